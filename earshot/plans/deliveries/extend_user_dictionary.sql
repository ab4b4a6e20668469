SELECT user_key, user_id, 'saved' AS source FROM model_users
UNION ALL
SELECT user_key,
       (SELECT coalesce(max(user_id), -1) FROM model_users)
           + row_number() OVER (ORDER BY source DESC, row_cnt DESC, user_key),
       source
FROM seen_users ANTI JOIN model_users USING (user_key)
