WITH trained AS (
    SELECT user_key, artist_id FROM delivered_complete_plays JOIN delivered_credits USING (song_id)
    WHERE artist_id IS NOT NULL
),
text_links AS (
    SELECT fields[1] AS notification_id, ids[2] AS artist_id
    FROM filled_lines WHERE folder = 'notification_actor'
),
text_triples AS (
    SELECT DISTINCT notification_id, fields[2] AS user_key, artist_id
    FROM filled_lines JOIN text_links ON fields[1] = notification_id
    WHERE folder = 'notification_clicks' AND fields[2] IS NOT NULL
),
sizes AS (
    SELECT artist_id, count(*) AS clicked_cnt,
           count(*) FILTER (user_key IN (SELECT user_key FROM trained)) AS predicted_cnt
    FROM text_triples SEMI JOIN trained USING (artist_id)
    GROUP BY artist_id
)
SELECT notification_id, artist_id AS cluster_id, clicked_cnt, predicted_cnt,
       clicked_cnt / predicted_cnt AS ctr
FROM text_links JOIN sizes USING (artist_id)
WHERE predicted_cnt > 0
