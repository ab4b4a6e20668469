SELECT artist_id AS cluster_id, user_key, count(*) AS notification_cnt,
       count(score) > 0 AS predicted
FROM triples LEFT JOIN notified_scores USING (user_key, artist_id)
GROUP BY artist_id, user_key
