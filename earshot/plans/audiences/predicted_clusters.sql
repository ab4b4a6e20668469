SELECT min(artist_id) AS cluster_id, list(artist_id ORDER BY artist_id) AS artist_ids, user_ids
FROM (
    SELECT artist_id, list(user_id ORDER BY user_id) AS user_ids
    FROM evaluation_rows JOIN notified_scores USING (user_key, artist_id) GROUP BY artist_id
)
GROUP BY user_ids
