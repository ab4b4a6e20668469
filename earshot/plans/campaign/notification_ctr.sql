WITH sizes AS (
    SELECT artist_id, count(*) AS clicked_cnt,
           count(*) FILTER (user_key IN (SELECT user_key FROM training_rows)) AS predicted_cnt
    FROM triples SEMI JOIN training_rows USING (artist_id)
    GROUP BY artist_id
)
SELECT notification_id, artist_id AS cluster_id, clicked_cnt, predicted_cnt,
       clicked_cnt / predicted_cnt AS ctr
FROM notification_artist JOIN sizes USING (artist_id)
WHERE predicted_cnt > 0
