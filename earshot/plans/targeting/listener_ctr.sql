WITH members AS (
    SELECT DISTINCT notification_id, user_key FROM listeners JOIN links USING (artist_id)
),
users AS (
    SELECT notification_id, m.user_key IS NOT NULL AS member, c.user_key IS NOT NULL AS clicked
    FROM members m FULL JOIN clickers c USING (notification_id, user_key)
)
SELECT notification_id, count(*) FILTER (member) AS audience_cnt,
       count(*) FILTER (member AND clicked) AS clicked_cnt,
       count(*) FILTER (NOT member) AS outside_cnt,
       clicked_cnt / nullif(audience_cnt, 0) AS ctr
FROM (SELECT DISTINCT notification_id FROM links) LEFT JOIN users USING (notification_id)
GROUP BY notification_id
