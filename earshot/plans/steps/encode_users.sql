SELECT user_key, played_at, song_id, play_date, user_id
FROM activity JOIN dictionary USING (user_key)
