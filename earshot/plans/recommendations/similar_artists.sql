WITH vectors AS (
    SELECT artist_id, features::DOUBLE[] AS v, sqrt(list_dot_product(v, v)) AS length
    FROM artist_factors WHERE length > 0
),
cosines AS (
    SELECT a.artist_id, b.artist_id AS similar_artist_id,
           list_dot_product(a.v, b.v) / (a.length * b.length) AS similarity
    FROM vectors a JOIN vectors b ON a.artist_id <> b.artist_id
)
SELECT artist_id,
       row_number() OVER (
           PARTITION BY artist_id ORDER BY similarity DESC, similar_artist_id
       )::INTEGER AS rank,
       similar_artist_id, similarity
FROM cosines
QUALIFY rank <= 5
