SELECT notification_id, count(sent_at) AS pushed_cnt, count(*) FILTER (clicked) AS clicked_cnt,
       count(has_click) - clicked_cnt AS unmatched_cnt, clicked_cnt / nullif(pushed_cnt, 0) AS ctr
FROM pushes
FULL JOIN (SELECT DISTINCT notification_id, user_key, true AS has_click FROM dated_clicks)
    USING (notification_id, user_key)
GROUP BY notification_id
