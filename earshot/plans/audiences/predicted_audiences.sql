SELECT artist_id, list(user_id ORDER BY user_id) AS user_ids, count(*) AS predicted_cnt
FROM scored_triples
GROUP BY artist_id
