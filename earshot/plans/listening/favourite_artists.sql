SELECT user_key,
       row_number() OVER (PARTITION BY user_key ORDER BY play_cnt DESC, artist_id)::INTEGER AS rank,
       artist_id, play_cnt, play_cnt / sum(play_cnt) OVER (PARTITION BY user_key) AS play_share
FROM (SELECT user_key, artist_id, count(*) AS play_cnt FROM training_rows GROUP BY ALL)
QUALIFY rank <= 5
