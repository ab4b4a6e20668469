SELECT artist_id, clicked_cnt, predicted_cnt FROM saved_model_sizes
