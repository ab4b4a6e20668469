SELECT artist_id, user_id, count(*) AS click_cnt, score
FROM evaluation_rows JOIN notified_scores USING (user_key, artist_id)
WHERE score > 0
GROUP BY ALL
