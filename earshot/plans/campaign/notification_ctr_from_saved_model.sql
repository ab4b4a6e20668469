SELECT notification_id, artist_id AS cluster_id, clicked_cnt, predicted_cnt,
       clicked_cnt / predicted_cnt AS ctr
FROM notification_artist JOIN saved_model_sizes USING (artist_id)
WHERE predicted_cnt > 0
