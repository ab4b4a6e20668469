SELECT notification_id, user_key, click_date FROM delivered_clicks
