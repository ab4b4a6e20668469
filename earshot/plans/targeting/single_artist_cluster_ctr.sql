WITH members AS (
    SELECT user_key, artist_id FROM notified_scores SEMI JOIN links USING (artist_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY score DESC, artist_id) = 1
)
SELECT notification_id, artist_id AS cluster_id, count(*) AS audience_cnt,
       count(clickers.user_key) AS clicked_cnt, clicked_cnt / audience_cnt AS ctr
FROM members JOIN links USING (artist_id) LEFT JOIN clickers USING (notification_id, user_key)
GROUP BY notification_id, artist_id
