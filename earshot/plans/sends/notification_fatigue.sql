SELECT basis, prior_cnt, count(*) AS push_cnt, count(*) FILTER (clicked) AS clicked_cnt,
       clicked_cnt / push_cnt AS ctr
FROM (
    SELECT 'sent' AS basis, clicked, (
        SELECT count(*) FROM pushes other
        WHERE other.user_key = p.user_key AND p.push_day - other.push_day BETWEEN 1 AND 7
    ) AS prior_cnt
    FROM pushes p
    UNION ALL
    SELECT 'clicked', clicked, (
        SELECT count(DISTINCT c.notification_id) FROM dated_clicks c
        WHERE c.user_key = p.user_key AND c.notification_id <> p.notification_id
          AND p.push_day - c.click_day BETWEEN 1 AND 7
    )
    FROM pushes p
)
GROUP BY basis, prior_cnt
