SELECT user_key, artist_id, count(*) FILTER (NOT is_old) AS play_cnt,
       count(*) FILTER (is_old) AS retired_cnt
FROM (
    SELECT *, coalesce(
        regexp_full_match(play_date, '[0-9]{8}')
        AND try_strptime(play_date, '%Y%m%d') BETWEEN DATE '0001-01-01' AND DATE '2024-03-07',
        false
    ) AS is_old
    FROM complete_plays
)
JOIN credits USING (song_id)
GROUP BY ALL HAVING play_cnt > 0
