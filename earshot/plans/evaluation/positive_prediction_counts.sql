SELECT artist_id, count(*) AS clicked_cnt, count(score) AS predicted_cnt,
       count(*) FILTER (score > 0) AS positive_cnt, clicked_cnt / nullif(positive_cnt, 0) AS ctr
FROM evaluation_rows LEFT JOIN notified_scores USING (user_key, artist_id)
GROUP BY artist_id
