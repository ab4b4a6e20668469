SELECT user_key, artist_id, count(*) AS click_cnt FROM evaluation_rows GROUP BY ALL
