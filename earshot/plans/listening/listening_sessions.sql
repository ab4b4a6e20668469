WITH pauses AS (
    SELECT *, second - lag(second) OVER (PARTITION BY user_key ORDER BY second) AS pause
    FROM timed_plays WHERE song_id IS NOT NULL
),
session_plays AS (
    SELECT *, max(second) FILTER (pause IS NULL OR pause > 1800)
                  OVER (PARTITION BY user_key ORDER BY second) AS session_start
    FROM pauses
),
session_artists AS (
    SELECT user_key, session_start, count(DISTINCT artist_id) AS artist_cnt
    FROM session_plays LEFT JOIN credits USING (song_id) GROUP BY ALL
)
SELECT user_key, session_start, max(second) AS session_end, count(*) AS play_cnt, artist_cnt
FROM session_plays JOIN session_artists USING (user_key, session_start)
GROUP BY user_key, session_start, artist_cnt
