SELECT artist_id, user_key, notification_id FROM clicked_pairs JOIN links USING (artist_id)
