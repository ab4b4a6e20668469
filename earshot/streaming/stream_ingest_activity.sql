SELECT user_key,
       if(regexp_full_match(played_at, '[0-9]{1,10}'), try_cast(played_at AS BIGINT), NULL)
           AS played_at,
       song_id,
       if(regexp_full_match(play_date, '[0-9]{8}') AND play_date >= '0001',
          try_strptime(play_date, '%Y%m%d')::DATE, NULL) AS play_day
FROM delivered_complete_plays
