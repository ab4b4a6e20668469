SELECT user_id, artist_id, 1.0::DOUBLE AS rating FROM training_rows JOIN dictionary USING (user_key)
