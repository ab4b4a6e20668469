SELECT user_key, played_at, song_id, play_date FROM delivered_plays
