WITH events AS (
    SELECT * EXCLUDE (file_date, line_no),
           count(*) FILTER (file_date <= play_date) AS on_time, count(*) FILTER (file_date > play_date) AS late
    FROM ${plays} WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT play_date, count(*) FILTER (on_time > 0) AS events_before, count(*) AS events_after,
       sum(late)::BIGINT AS late_rows
FROM events GROUP BY play_date
