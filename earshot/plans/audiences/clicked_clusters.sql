SELECT min(artist_id) AS cluster_id, list(artist_id ORDER BY artist_id) AS artist_ids,
       len(audience) AS clicked_cnt, len(list_distinct(audience)) AS user_cnt
FROM (
    SELECT artist_id, list(user_key ORDER BY user_key) AS audience
    FROM evaluation_rows GROUP BY artist_id
)
GROUP BY audience
