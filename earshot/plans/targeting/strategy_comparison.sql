WITH linked_plays AS (
    SELECT user_key, artist_id, count(*) AS play_cnt
    FROM training_rows SEMI JOIN links USING (artist_id) GROUP BY ALL
),
linked_scores AS (SELECT * FROM notified_scores SEMI JOIN links USING (artist_id)),
audiences AS (
    SELECT 'all_listeners' AS strategy, user_key, artist_id FROM linked_plays
    UNION ALL
    SELECT 'favourite_artist', user_key, artist_id FROM linked_plays
    QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY play_cnt DESC, artist_id) = 1
    UNION ALL
    SELECT 'top_100_users', user_key, artist_id FROM linked_scores
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY score DESC, user_id) <= 100
    UNION ALL
    SELECT 'best_scoring_artist', user_key, artist_id FROM linked_scores
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY score DESC, artist_id) = 1
),
pushes AS (
    SELECT DISTINCT strategy, notification_id, user_key FROM audiences JOIN links USING (artist_id)
),
strategies (strategy) AS (
    VALUES ('all_listeners'), ('favourite_artist'), ('top_100_users'), ('best_scoring_artist')
)
SELECT strategy, count(pushes.user_key) AS sent_cnt, count(clickers.user_key) AS clicked_cnt,
       clicked_cnt / nullif(sent_cnt, 0) AS ctr,
       count(clickers.user_key)
           / nullif((SELECT count(*) FROM clickers SEMI JOIN links USING (notification_id)), 0)
           AS recall
FROM strategies
LEFT JOIN pushes USING (strategy)
LEFT JOIN clickers USING (notification_id, user_key)
GROUP BY strategy
