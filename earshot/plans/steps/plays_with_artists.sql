SELECT song_id, user_key, played_at, play_date, artist_id
FROM complete_plays JOIN song_artist USING (song_id)
WHERE artist_id IS NOT NULL
