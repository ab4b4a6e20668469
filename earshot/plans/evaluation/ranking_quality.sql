WITH ranked AS (
    SELECT user_key, artist_id,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC, artist_id) AS rank
    FROM notified_scores
),
relevant AS (
    SELECT user_key, rank, row_number() OVER (PARTITION BY user_key ORDER BY rank) AS best_rank
    FROM ranked SEMI JOIN clicked_pairs USING (user_key, artist_id)
)
SELECT user_key, count(*) AS relevant_cnt, count(*) FILTER (rank <= 5) AS hit_cnt,
       hit_cnt / 5 AS precision_at_5, hit_cnt / relevant_cnt AS recall_at_5,
       sum(if(rank <= 5, 1 / log2(rank + 1), 0))
           / sum(if(best_rank <= 5, 1 / log2(best_rank + 1), 0)) AS ndcg_at_5
FROM relevant
GROUP BY user_key
