WITH click_numbers AS (
    SELECT user_key, row_number() OVER (ORDER BY row_cnt DESC, user_key) - 1 AS user_id
    FROM click_keys
),
trained_numbers AS (SELECT user_id FROM dictionary SEMI JOIN training_rows USING (user_key)),
sizes AS (
    SELECT artist_id, count(*) AS clicked_cnt,
           count(*) FILTER (user_id IN (SELECT user_id FROM trained_numbers)) AS predicted_cnt
    FROM triples JOIN click_numbers USING (user_key) SEMI JOIN training_rows USING (artist_id)
    GROUP BY artist_id
)
SELECT notification_id, artist_id AS cluster_id, clicked_cnt, predicted_cnt,
       clicked_cnt / predicted_cnt AS ctr
FROM notification_artist JOIN sizes USING (artist_id)
WHERE predicted_cnt > 0
