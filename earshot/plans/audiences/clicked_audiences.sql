SELECT artist_id, list(user_id ORDER BY user_id) AS user_ids, count(*) AS clicked_cnt,
       (SELECT list(notification_id ORDER BY notification_id) FROM links
        WHERE links.artist_id = triples.artist_id) AS notification_ids
FROM triples JOIN dictionary USING (user_key)
GROUP BY artist_id
