SELECT notification_id, user_key, click_date, artist_id,
       CASE WHEN artist_id IS NULL THEN 'no_artist'
            WHEN u.features IS NULL THEN 'cold_user'
            WHEN a.features IS NULL THEN 'cold_artist'
            ELSE 'scored'
       END AS status,
       list_dot_product(u.features::DOUBLE[], a.features::DOUBLE[]) AS score
FROM notification_clicks
LEFT JOIN links USING (notification_id)
LEFT JOIN known_users u USING (user_key)
LEFT JOIN artist_factors a USING (artist_id)
WHERE notification_id IS NOT NULL AND user_key IS NOT NULL
