WITH all_links AS (
    SELECT * FROM links UNION SELECT * FROM delivered_links WHERE COLUMNS(*) IS NOT NULL
),
all_clickers AS (
    SELECT * FROM clickers
    UNION SELECT notification_id, user_key FROM delivered_clicks WHERE user_key IS NOT NULL
),
sizes AS (
    SELECT artist_id, count(*) AS clicked_cnt,
           count(*) FILTER (user_key IN (SELECT user_key FROM known_users)) AS predicted_cnt
    FROM all_clickers JOIN all_links USING (notification_id)
    SEMI JOIN artist_factors USING (artist_id)
    GROUP BY artist_id
)
SELECT notification_id, artist_id AS cluster_id, clicked_cnt, predicted_cnt,
       clicked_cnt / predicted_cnt AS ctr
FROM all_links JOIN sizes USING (artist_id)
WHERE predicted_cnt > 0
