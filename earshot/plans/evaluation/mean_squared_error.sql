SELECT count(*) AS row_cnt, avg(pow(1 - score, 2)) AS mse
FROM training_rows JOIN scored_triples USING (user_key, artist_id)
