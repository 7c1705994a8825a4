WITH events AS (
    SELECT * EXCLUDE (file_date, line_no), epoch_ms(ts - ts % 1000) AS second, count(*) AS copies
    FROM log_events WHERE page = 'NextSong' AND ts IS NOT NULL AND sessionid IS NOT NULL GROUP BY ALL
)
SELECT md5(sessionid::VARCHAR || strftime(second, '%Y-%m-%d %H:%M:%S')) AS songplay_id, sessionid AS session_id,
       second AS start_time, sum(copies)::BIGINT AS play_rows, count(*) AS distinct_events
FROM events GROUP BY ALL HAVING play_rows > 1
