SELECT 'user' AS side, user_id AS id, user_key, features,
       CASE WHEN features IS NULL THEN 'no_vector' WHEN user_key IS NULL THEN 'no_key' ELSE 'ok' END
           AS status
FROM model_users FULL JOIN user_factors USING (user_id)
UNION ALL
SELECT 'artist', artist_id, NULL, features, 'ok' FROM artist_factors
