SELECT notification_id, (second // 3600 % 24)::INTEGER AS send_hour,
       count(DISTINCT user_key) AS listener_cnt
FROM timed_plays JOIN credits USING (song_id) JOIN links USING (artist_id)
GROUP BY notification_id, send_hour
QUALIFY row_number() OVER (PARTITION BY notification_id ORDER BY listener_cnt DESC, send_hour) = 1
