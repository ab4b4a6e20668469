SELECT row_number() OVER (ORDER BY artist_id, user_id, notification_id)::INTEGER AS position,
       artist_id, user_id, user_key, notification_id
FROM evaluation_rows JOIN dictionary USING (user_key)
QUALIFY position <= 100
