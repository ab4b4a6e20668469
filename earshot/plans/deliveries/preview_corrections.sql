WITH sent_credits AS (
    SELECT DISTINCT fields[1] AS song_id, ids[2] AS artist_id FROM parsed_lines
    WHERE folder = 'newmetadata' AND len(fields) = 2
      AND song_id IS NOT NULL AND artist_id IS NOT NULL
),
all_credits AS (FROM credits ANTI JOIN sent_credits USING (song_id) UNION ALL FROM sent_credits),
changes AS (
    SELECT user_key, artist_id, sum(sign) AS change
    FROM complete_plays
    JOIN (SELECT *, 1 AS sign FROM all_credits UNION ALL SELECT *, -1 FROM credits) USING (song_id)
    GROUP BY ALL HAVING change <> 0
)
SELECT artist_id, sum(greatest(change, 0))::BIGINT AS gained_cnt,
       sum(greatest(-change, 0))::BIGINT AS lost_cnt, count(*) AS listener_cnt
FROM changes GROUP BY artist_id
