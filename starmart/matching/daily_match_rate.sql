SELECT start_time::DATE AS play_date, count(*) AS plays, count(song_id) AS matched,
       avg((song_id IS NOT NULL)::INTEGER) AS match_rate
FROM stored_plays GROUP BY ALL
