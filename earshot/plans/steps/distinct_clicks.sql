SELECT notification_id, user_key, artist_id FROM triples
