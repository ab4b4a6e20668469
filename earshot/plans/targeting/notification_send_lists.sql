SELECT notification_id, user_key, artist_id, score FROM send_lists
