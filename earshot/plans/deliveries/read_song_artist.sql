SELECT song_id, artist_id FROM delivered_credits
