SELECT DISTINCT start_time, hour(start_time)::INTEGER AS hour, day(start_time)::INTEGER AS day,
       week(start_time)::INTEGER AS week, month(start_time)::INTEGER AS month, year(start_time)::INTEGER AS year,
       (isodow(start_time) - 1)::INTEGER AS weekday_mon0, dayofweek(start_time)::INTEGER AS weekday_sun0,
       (dayofweek(start_time) + 1)::INTEGER AS weekday_sun1
FROM ${plays} WHERE ts IS NOT NULL
