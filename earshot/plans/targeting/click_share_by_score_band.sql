WITH bands AS (
    SELECT floor(10 * score)::BIGINT AS band, count(*) AS pair_cnt,
           count(clicked_pairs.user_key) AS clicked_cnt
    FROM notified_scores LEFT JOIN clicked_pairs USING (user_key, artist_id)
    GROUP BY band
)
SELECT band, pair_cnt, clicked_cnt,
       (sum(pair_cnt) OVER higher)::BIGINT AS reach_cnt,
       (sum(clicked_cnt) OVER higher)::BIGINT AS reach_clicked_cnt,
       reach_clicked_cnt / reach_cnt AS ctr
FROM bands
WINDOW higher AS (ORDER BY band DESC)
