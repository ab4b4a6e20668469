WITH delivered AS (SELECT DISTINCT * FROM delivered_credits WHERE COLUMNS(*) IS NOT NULL)
SELECT song_id, artist_id, false AS is_new FROM credits ANTI JOIN delivered USING (song_id)
UNION ALL
SELECT song_id, artist_id, credits.song_id IS NULL
FROM delivered LEFT JOIN credits USING (song_id, artist_id)
