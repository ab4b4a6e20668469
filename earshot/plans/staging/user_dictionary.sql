SELECT user_key, user_id, source, row_cnt FROM dictionary
