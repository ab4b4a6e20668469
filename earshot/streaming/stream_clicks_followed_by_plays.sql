SELECT notification_id, user_key, click_day, artist_id, min(second) AS first_played_at
FROM dated_clicks
JOIN links USING (notification_id)
JOIN (SELECT * FROM timed_plays JOIN credits USING (song_id)) USING (user_key, artist_id)
WHERE second >= epoch(click_day) AND second < epoch(click_day) + 48 * 3600
GROUP BY notification_id, user_key, click_day, artist_id
