WITH outcomes AS (
    SELECT artist_id,
           CASE WHEN user_id IS NULL THEN 'unknown_user'
                WHEN u.features IS NULL THEN 'no_vector'
                WHEN a.features IS NULL THEN 'unknown_artist'
                ELSE 'predicted'
           END AS outcome
    FROM triples
    LEFT JOIN model_users USING (user_key)
    LEFT JOIN user_factors u USING (user_id)
    LEFT JOIN artist_factors a USING (artist_id)
)
SELECT artist_id, count(*) AS clicked_cnt,
       count(*) FILTER (outcome = 'unknown_user') AS unknown_user_cnt,
       count(*) FILTER (outcome = 'no_vector') AS no_vector_cnt,
       count(*) FILTER (outcome = 'unknown_artist') AS unknown_artist_cnt,
       count(*) FILTER (outcome = 'predicted') AS predicted_cnt,
       predicted_cnt / clicked_cnt AS coverage
FROM outcomes
GROUP BY artist_id
