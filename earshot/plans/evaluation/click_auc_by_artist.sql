WITH labelled AS (
    SELECT artist_id, score, clicked_pairs.user_key IS NOT NULL AS clicked
    FROM notified_scores LEFT JOIN clicked_pairs USING (user_key, artist_id)
),
areas AS (
    SELECT artist_id, avg((sign(c.score - o.score) + 1) / 2) AS auc
    FROM labelled c JOIN labelled o USING (artist_id)
    WHERE c.clicked AND NOT o.clicked
    GROUP BY artist_id
)
SELECT artist_id, count(*) FILTER (clicked) AS clicker_cnt,
       count(*) FILTER (NOT clicked) AS other_cnt, auc
FROM notified_artists
SEMI JOIN artist_factors USING (artist_id)
LEFT JOIN labelled USING (artist_id)
LEFT JOIN areas USING (artist_id)
GROUP BY artist_id, auc
