SELECT user_key, artist_id, count(*) AS play_cnt FROM training_rows GROUP BY ALL
