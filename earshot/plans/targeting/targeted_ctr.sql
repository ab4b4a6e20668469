WITH audiences AS (
    SELECT artist_id, user_key FROM notified_scores
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY score DESC, user_id) <= 100
),
members AS (SELECT DISTINCT notification_id, user_key FROM audiences JOIN links USING (artist_id))
SELECT notification_id, count(*) AS audience_cnt, count(clickers.user_key) AS clicked_cnt,
       clicked_cnt / audience_cnt AS ctr
FROM members LEFT JOIN clickers USING (notification_id, user_key)
GROUP BY notification_id
