SELECT notification_id, artist_id FROM delivered_links
