WITH recommended AS (
    SELECT user_key, artist_id FROM known_scores
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY score DESC, artist_id) <= 5
),
pairs AS (
    SELECT artist_id, r.user_key IS NOT NULL AS recommended, l.user_key IS NOT NULL AS heard
    FROM recommended r FULL JOIN listeners l USING (user_key, artist_id)
)
SELECT artist_id, count(*) FILTER (recommended) AS recommended_cnt,
       count(*) FILTER (heard) AS listener_cnt,
       count(*) FILTER (recommended AND heard) AS both_cnt
FROM pairs FULL JOIN artist_factors USING (artist_id)
GROUP BY ALL
