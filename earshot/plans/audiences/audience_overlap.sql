SELECT artist_a, artist_b, a_cnt, b_cnt, shared_cnt, jaccard
FROM shared_listeners
WHERE artist_a IN (SELECT artist_id FROM notified_artists)
  AND artist_b IN (SELECT artist_id FROM notified_artists)
