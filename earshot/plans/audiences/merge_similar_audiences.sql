WITH RECURSIVE edges AS (
    SELECT artist_a AS one, artist_b AS other FROM shared_listeners WHERE jaccard >= 0.5
    UNION ALL
    SELECT artist_b, artist_a FROM shared_listeners WHERE jaccard >= 0.5
),
reach AS (
    SELECT artist_id, artist_id AS reached FROM audience_sizes
    UNION
    SELECT artist_id, other FROM reach JOIN edges ON one = reached
)
SELECT artist_id, min(reached) AS cluster_id, count(*) AS artist_cnt FROM reach GROUP BY artist_id
