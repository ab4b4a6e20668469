SELECT user_id, artist_id, 1.0::DOUBLE AS rating, score
FROM training_rows JOIN scored_triples USING (user_key, artist_id)
