WITH picks AS (
    SELECT user_key, artist_id, score
    FROM known_scores ANTI JOIN listeners USING (user_key, artist_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY score DESC, artist_id) = 1
),
played AS (
    SELECT user_key, artist_id AS played_artist_id, features AS played, count(*) AS play_cnt
    FROM training_rows JOIN artist_factors USING (artist_id) GROUP BY ALL
),
reasons AS (
    SELECT user_key, played_artist_id, play_cnt,
           play_cnt * list_dot_product(features::DOUBLE[], played::DOUBLE[]) AS pull
    FROM picks JOIN artist_factors USING (artist_id) JOIN played USING (user_key)
    WHERE pull > 0
    QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY pull DESC, played_artist_id) = 1
)
SELECT user_key, artist_id, score, played_artist_id, play_cnt
FROM picks LEFT JOIN reasons USING (user_key)
