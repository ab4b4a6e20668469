WITH popular AS (
    SELECT row_number() OVER (ORDER BY listener_cnt DESC, artist_id)::INTEGER AS rank, artist_id
    FROM audience_sizes QUALIFY rank <= 5
)
SELECT user_key,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, artist_id)::INTEGER AS rank,
       artist_id, score, 'model' AS source
FROM known_scores SEMI JOIN seen_users USING (user_key)
QUALIFY rank <= 5
UNION ALL
SELECT user_key, rank, artist_id, NULL, 'popular'
FROM (SELECT user_key FROM seen_users ANTI JOIN known_users USING (user_key)), popular
