SELECT notification_id, user_key, click_date, artist_id
FROM notification_clicks JOIN notification_artist USING (notification_id)
WHERE artist_id IS NOT NULL
