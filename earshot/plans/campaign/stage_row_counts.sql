SELECT 'plays' AS stage, count(*) AS row_cnt FROM activity
UNION ALL SELECT 'complete_plays', count(*) FROM complete_plays
UNION ALL SELECT 'credited_plays', count(*) FROM complete_plays SEMI JOIN credits USING (song_id)
UNION ALL SELECT 'training_rows', count(*) FROM training_rows
UNION ALL SELECT 'training_pairs', count(*) FROM listeners
UNION ALL SELECT 'click_rows', count(*) FROM notification_clicks
UNION ALL SELECT 'evaluation_rows', count(*) FROM evaluation_rows
UNION ALL SELECT 'click_triples', count(*) FROM triples
UNION ALL SELECT 'predicted_triples', count(*) FROM triples
WHERE user_key IN (SELECT user_key FROM listeners)
  AND artist_id IN (SELECT artist_id FROM listeners)
