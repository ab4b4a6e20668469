SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, artist_id)::INTEGER AS rank,
       artist_id, score
FROM all_scores
QUALIFY rank <= 5
