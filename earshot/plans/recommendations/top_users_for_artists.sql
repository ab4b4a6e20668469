SELECT artist_id,
       row_number() OVER (PARTITION BY artist_id ORDER BY score DESC, user_id)::INTEGER AS rank,
       user_id, user_key, score
FROM all_scores SEMI JOIN notified_artists USING (artist_id) LEFT JOIN model_users USING (user_id)
QUALIFY rank <= 5
