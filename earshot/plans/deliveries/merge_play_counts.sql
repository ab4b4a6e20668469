SELECT user_key, artist_id, count(*) AS play_cnt, count(*) FILTER (added) AS added_cnt
FROM (
    SELECT user_key, artist_id, false AS added FROM training_rows
    UNION ALL
    SELECT user_key, artist_id, true FROM delivered_complete_plays JOIN song_artist USING (song_id)
    WHERE artist_id IS NOT NULL
)
GROUP BY user_key, artist_id
