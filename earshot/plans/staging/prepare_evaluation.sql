SELECT notification_id, user_id, user_key, artist_id
FROM evaluation_rows JOIN dictionary USING (user_key)
