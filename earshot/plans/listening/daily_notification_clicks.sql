WITH days AS (
    SELECT notification_id, click_day, count(*) AS click_cnt, count(DISTINCT user_key) AS user_cnt,
           count(DISTINCT user_key) FILTER (click_day = first_day) AS new_user_cnt
    FROM (
        SELECT *, min(click_day) OVER (PARTITION BY notification_id, user_key) AS first_day
        FROM dated_clicks
    )
    GROUP BY notification_id, click_day
)
SELECT *, (sum(new_user_cnt) OVER so_far)::BIGINT AS total_user_cnt
FROM days
WINDOW so_far AS (PARTITION BY notification_id ORDER BY click_day)
