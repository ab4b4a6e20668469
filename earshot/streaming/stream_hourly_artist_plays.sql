SELECT artist_id, second // 3600 * 3600 AS hour_start, count(*) AS play_cnt
FROM timed_plays JOIN credits USING (song_id)
GROUP BY ALL
