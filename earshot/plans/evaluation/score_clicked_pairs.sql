SELECT artist_id, user_id, score FROM scored_triples
