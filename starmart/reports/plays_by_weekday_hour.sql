SELECT (isodow(start_time) - 1)::INTEGER AS weekday, hour(start_time)::INTEGER AS hour, level, count(*) AS plays,
       count(DISTINCT user_id) AS listeners, coalesce(sum(length), 0) AS seconds
FROM ${plays} WHERE ts IS NOT NULL GROUP BY ALL
