SELECT artist_a, artist_b, jaccard AS similarity FROM shared_listeners WHERE jaccard >= 0.8
