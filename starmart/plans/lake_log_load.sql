SELECT DISTINCT start_time, userid AS user_id, song_id, artist_id, level, sessionid AS session_id, location,
       useragent AS user_agent, hour(start_time)::INTEGER AS hour, day(start_time)::INTEGER AS day,
       week(start_time)::INTEGER AS week, month(start_time)::INTEGER AS month, year(start_time)::INTEGER AS year,
       (dayofweek(start_time) + 1)::INTEGER AS weekday
FROM ${plays} JOIN stored_songs ON song = title
