SELECT song_id, user_id, user_key, artist_id
FROM staged_training_rows JOIN dictionary USING (user_key)
