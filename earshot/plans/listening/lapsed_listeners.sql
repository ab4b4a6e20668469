SELECT artist_id, user_key, count(*) AS play_cnt, max(play_day) AS last_play_day
FROM dated_plays JOIN credits USING (song_id) SEMI JOIN notified_artists USING (artist_id)
GROUP BY artist_id, user_key
HAVING play_cnt >= 5 AND last_play_day < DATE '2024-03-22'
