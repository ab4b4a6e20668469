WITH audiences AS (
    SELECT artist_id, list(user_key ORDER BY user_key) AS audience,
           count(*) FILTER (user_key IN (SELECT user_key FROM staged_training_rows))
               AS predicted_cnt
    FROM evaluation_rows GROUP BY artist_id
)
SELECT min(artist_id) AS cluster_id, len(audience) AS clicked_cnt, predicted_cnt,
       len(audience) / predicted_cnt AS ctr
FROM audiences
WHERE predicted_cnt > 0
GROUP BY audience, predicted_cnt
HAVING bool_or(artist_id IN (SELECT artist_id FROM staged_training_rows))
