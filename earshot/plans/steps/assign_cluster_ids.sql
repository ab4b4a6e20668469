SELECT artist_id, min(artist_id) OVER equal AS cluster_id, count(*) OVER equal AS artist_cnt,
       len(list_distinct(audience)) AS user_cnt
FROM (
    SELECT artist_id, list(user_key ORDER BY user_key) AS audience
    FROM evaluation_rows GROUP BY artist_id
)
WINDOW equal AS (PARTITION BY audience)
