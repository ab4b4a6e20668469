SELECT artist_id, play_day, count(*) AS play_cnt, count(DISTINCT user_key) AS listener_cnt,
       count(DISTINCT user_key) FILTER (play_day = first_day) AS new_listener_cnt
FROM (
    SELECT *, min(play_day) OVER (PARTITION BY artist_id, user_key) AS first_day
    FROM dated_plays JOIN credits USING (song_id)
)
GROUP BY artist_id, play_day
