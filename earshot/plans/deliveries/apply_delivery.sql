WITH sent_credits AS (
    SELECT DISTINCT fields[1] AS song_id, ids[2] AS artist_id FROM parsed_lines
    WHERE folder = 'newmetadata' AND len(fields) = 2
      AND song_id IS NOT NULL AND artist_id IS NOT NULL
),
all_credits AS (FROM credits ANTI JOIN sent_credits USING (song_id) UNION ALL FROM sent_credits),
all_plays AS (
    SELECT user_key, song_id FROM complete_plays
    UNION ALL
    SELECT fields[1], fields[3] FROM parsed_lines
    WHERE folder = 'activity' AND len(fields) = 4 AND list_count(fields) = 4
),
all_clicks AS (
    FROM clickers
    UNION
    SELECT ids[1], fields[2] FROM parsed_lines
    WHERE folder = 'notification_clicks' AND len(fields) = 3 AND fields[2] IS NOT NULL
),
all_links AS (
    FROM links
    UNION
    SELECT ids[1], ids[2] FROM parsed_lines
    WHERE folder = 'notification_actor' AND len(fields) = 2 AND ids[2] IS NOT NULL
),
trained AS (SELECT user_key, artist_id FROM all_plays JOIN all_credits USING (song_id)),
heard AS (
    SELECT artist_id, count(*) AS plays, count(DISTINCT user_key) AS users FROM trained GROUP BY ALL
),
clicked AS (
    SELECT artist_id, count(*) AS clicks,
           count(*) FILTER (user_key IN (SELECT user_key FROM trained)) AS by_listeners
    FROM all_clicks JOIN all_links USING (notification_id) GROUP BY artist_id
)
SELECT artist_id, coalesce(plays, 0) AS play_cnt, coalesce(users, 0) AS listener_cnt,
       coalesce(clicks, 0) AS clicked_cnt,
       if(plays IS NULL, 0, coalesce(by_listeners, 0)) AS predicted_cnt
FROM heard FULL JOIN clicked USING (artist_id)
