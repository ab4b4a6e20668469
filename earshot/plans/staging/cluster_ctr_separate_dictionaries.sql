WITH click_numbers AS (
    SELECT user_key, row_number() OVER (ORDER BY row_cnt DESC, user_key) - 1 AS user_id
    FROM click_keys
),
trained_numbers AS (SELECT user_id FROM dictionary SEMI JOIN staged_training_rows USING (user_key)),
audiences AS (
    SELECT artist_id, list(user_id ORDER BY user_id) AS audience,
           count(*) FILTER (user_id IN (SELECT user_id FROM trained_numbers)) AS predicted_cnt
    FROM evaluation_rows JOIN click_numbers USING (user_key) GROUP BY artist_id
)
SELECT min(artist_id) AS cluster_id, len(audience) AS clicked_cnt, predicted_cnt,
       len(audience) / predicted_cnt AS ctr
FROM audiences
WHERE predicted_cnt > 0
GROUP BY audience, predicted_cnt
HAVING bool_or(artist_id IN (SELECT artist_id FROM staged_training_rows))
