SELECT notification_id, user_key, artist_id, score FROM send_lists
QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY score DESC, notification_id) <= 3
