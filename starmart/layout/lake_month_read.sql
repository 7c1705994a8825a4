WITH months AS (
    SELECT year(start_time)::INTEGER AS year, month(start_time)::INTEGER AS month, count(*) AS plays,
           count(DISTINCT user_id) AS users, min(start_time) AS first_start, max(start_time) AS last_start
    FROM stored_plays GROUP BY ALL
)
SELECT 'root' AS route, * FROM months
UNION ALL SELECT 'glob', * FROM months
UNION ALL SELECT 'latest', * FROM months WHERE last_start = (SELECT max(start_time) FROM stored_plays)
