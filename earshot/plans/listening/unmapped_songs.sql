SELECT song_id,
       if(song_id IN (SELECT song_id FROM song_artist), 'null_artist', 'no_credit') AS reason,
       count(*) AS play_cnt, count(DISTINCT user_key) AS listener_cnt
FROM complete_plays ANTI JOIN credits USING (song_id)
GROUP BY song_id
