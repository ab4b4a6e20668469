-- Terms that the statements share, written for clarity and small data rather than for speed.
WITH
credits AS (
    SELECT DISTINCT song_id, artist_id FROM song_artist
    WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
),
complete_plays AS (
    SELECT * FROM activity
    WHERE user_key IS NOT NULL AND played_at IS NOT NULL
      AND song_id IS NOT NULL AND play_date IS NOT NULL
),
training_rows AS (
    SELECT user_key, song_id, artist_id FROM complete_plays JOIN song_artist USING (song_id)
    WHERE artist_id IS NOT NULL
),
staged_training_rows AS (
    SELECT user_key, song_id, artist_id FROM activity JOIN song_artist USING (song_id)
    WHERE user_key IS NOT NULL AND artist_id IS NOT NULL
),
listeners AS (SELECT DISTINCT user_key, artist_id FROM training_rows),
audience_sizes AS (SELECT artist_id, count(*) AS listener_cnt FROM listeners GROUP BY ALL),
shared_listeners AS (
    SELECT artist_a, artist_b, x.listener_cnt AS a_cnt, y.listener_cnt AS b_cnt, shared_cnt,
           shared_cnt / (x.listener_cnt + y.listener_cnt - shared_cnt) AS jaccard
    FROM (
        SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(*) AS shared_cnt
        FROM listeners a JOIN listeners b ON a.user_key = b.user_key AND a.artist_id < b.artist_id
        GROUP BY ALL
    )
    JOIN audience_sizes x ON x.artist_id = artist_a
    JOIN audience_sizes y ON y.artist_id = artist_b
),
links AS (
    SELECT DISTINCT notification_id, artist_id FROM notification_artist
    WHERE notification_id IS NOT NULL AND artist_id IS NOT NULL
),
notified_artists AS (
    SELECT DISTINCT artist_id FROM notification_artist WHERE artist_id IS NOT NULL
),
clickers AS (
    SELECT DISTINCT notification_id, user_key FROM notification_clicks
    WHERE notification_id IS NOT NULL AND user_key IS NOT NULL
),
evaluation_rows AS (
    SELECT notification_id, user_key, artist_id
    FROM notification_clicks JOIN notification_artist USING (notification_id)
    WHERE user_key IS NOT NULL AND artist_id IS NOT NULL
),
triples AS (SELECT DISTINCT * FROM evaluation_rows),
clicked_pairs AS (SELECT DISTINCT user_key, artist_id FROM triples),
play_keys AS (
    SELECT user_key, count(*) AS row_cnt FROM activity WHERE user_key IS NOT NULL GROUP BY ALL
),
click_keys AS (
    SELECT user_key, count(*) AS row_cnt FROM notification_clicks
    WHERE user_key IS NOT NULL GROUP BY ALL
),
seen_users AS (
    SELECT *, 'plays' AS source FROM play_keys
    UNION ALL
    SELECT *, 'clicks' FROM click_keys ANTI JOIN play_keys USING (user_key)
),
dictionary AS (
    SELECT user_key,
           row_number() OVER (ORDER BY source DESC, row_cnt DESC, user_key) - 1 AS user_id,
           source, row_cnt
    FROM seen_users
),
dated_plays AS (
    SELECT user_key, song_id, try_strptime(play_date, '%Y%m%d')::DATE AS play_day FROM activity
    WHERE user_key IS NOT NULL AND regexp_full_match(play_date, '[0-9]{8}')
      AND play_day >= DATE '0001-01-01'
),
timed_plays AS (
    SELECT user_key, song_id, try_cast(played_at AS BIGINT) AS second FROM activity
    WHERE user_key IS NOT NULL AND regexp_full_match(played_at, '[0-9]{1,10}')
),
dated_clicks AS (
    SELECT notification_id, user_key, try_strptime(click_date, '%Y%m%d')::DATE AS click_day
    FROM notification_clicks
    WHERE notification_id IS NOT NULL AND user_key IS NOT NULL
      AND regexp_full_match(click_date, '[0-9]{8}') AND click_day >= DATE '0001-01-01'
),
timed_sends AS (
    SELECT notification_id, user_key, try_cast(sent_at AS BIGINT) AS second FROM notification_sends
    WHERE notification_id IS NOT NULL AND user_key IS NOT NULL
      AND regexp_full_match(sent_at, '[0-9]{1,10}')
),
pushes AS (
    SELECT notification_id, user_key, min(second) AS sent_at,
           DATE '1970-01-01' + (min(second) // 86400)::INTEGER AS push_day,
           coalesce(max(click_day) >= push_day, false) AS clicked
    FROM timed_sends LEFT JOIN dated_clicks USING (notification_id, user_key)
    GROUP BY notification_id, user_key
),
known_users AS (SELECT * FROM model_users JOIN user_factors USING (user_id)),
all_scores AS NOT MATERIALIZED (
    SELECT user_id, artist_id,
           list_dot_product(u.features::DOUBLE[], a.features::DOUBLE[]) AS score
    FROM user_factors u, artist_factors a
),
known_scores AS NOT MATERIALIZED (SELECT * FROM all_scores JOIN model_users USING (user_id)),
notified_scores AS (SELECT * FROM known_scores SEMI JOIN notified_artists USING (artist_id)),
send_lists AS (
    SELECT notification_id, user_key, artist_id, score
    FROM (
        SELECT * FROM notified_scores
        QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY score DESC, user_id)
            <= (SELECT (count(*) + 99) // 100 FROM known_users)
    )
    JOIN links USING (artist_id)
    QUALIFY row_number() OVER (
        PARTITION BY notification_id, user_key ORDER BY score DESC, artist_id
    ) = 1
),
scored_triples AS (SELECT * FROM triples JOIN notified_scores USING (user_key, artist_id)),
saved_model_sizes AS (
    SELECT artist_id, count(*) AS clicked_cnt, count(score) AS predicted_cnt
    FROM triples LEFT JOIN notified_scores USING (user_key, artist_id) GROUP BY ALL
),
split_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line_text, ',("[^"]*"|[^,]*)', 1),
        lambda field: nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')
    ) AS fields
    FROM delivery_lines
),
parsed_lines AS (
    SELECT *, list_transform(
        fields,
        lambda field: if(regexp_full_match(field, ' *[+-]?[0-9]+ *'),
                         try_cast(trim(field) AS INTEGER)::BIGINT, NULL)
    ) AS ids
    FROM split_lines
),
filled_lines AS (SELECT * FROM parsed_lines WHERE NOT regexp_full_match(line_text, ' *')),
delivered_plays AS (
    SELECT fields[1] AS user_key, fields[2] AS played_at, fields[3] AS song_id,
           fields[4] AS play_date
    FROM filled_lines WHERE folder = 'activity'
),
delivered_complete_plays AS (SELECT * FROM delivered_plays WHERE COLUMNS(*) IS NOT NULL),
delivered_credits AS (
    SELECT fields[1] AS song_id, ids[2] AS artist_id FROM filled_lines WHERE folder = 'newmetadata'
),
delivered_clicks AS (
    SELECT ids[1] AS notification_id, fields[2] AS user_key, fields[3] AS click_date
    FROM filled_lines WHERE folder = 'notification_clicks'
),
delivered_links AS (
    SELECT ids[1] AS notification_id, ids[2] AS artist_id
    FROM filled_lines WHERE folder = 'notification_actor'
)
