SELECT DISTINCT start_time, hour(start_time)::INTEGER AS hour, day(start_time)::INTEGER AS day,
       week(start_time)::INTEGER AS week, month(start_time)::INTEGER AS month, year(start_time)::INTEGER AS year,
       dayofweek(start_time)::INTEGER AS weekday
FROM stored_plays WHERE start_time IS NOT NULL
