SELECT notification_id, artist_id, count(DISTINCT user_key) AS clicker_cnt,
       count(*) FILTER (click_day - play_day BETWEEN 1 AND 3) AS before_cnt,
       count(*) FILTER (play_day - click_day BETWEEN 1 AND 3) AS after_cnt
FROM (SELECT notification_id, user_key, min(click_day) AS click_day FROM dated_clicks GROUP BY ALL)
JOIN links USING (notification_id)
LEFT JOIN (SELECT * FROM dated_plays JOIN credits USING (song_id)) USING (user_key, artist_id)
GROUP BY notification_id, artist_id
