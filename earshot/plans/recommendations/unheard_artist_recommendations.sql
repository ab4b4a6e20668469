SELECT user_key,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, artist_id)::INTEGER AS rank,
       artist_id, score
FROM known_scores ANTI JOIN listeners USING (user_key, artist_id)
QUALIFY rank <= 5
