SELECT DISTINCT ON (play_date) play_date AS start_time, hour(epoch_ms(ts))::INTEGER AS hour,
       day(play_date)::INTEGER AS day, week(play_date)::INTEGER AS week, month(play_date)::INTEGER AS month,
       year(play_date)::INTEGER AS year, (isodow(play_date) - 1)::INTEGER AS weekday
FROM ${plays} WHERE ts IS NOT NULL ORDER BY file_date, line_no
