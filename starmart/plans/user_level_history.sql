WITH marked AS (
    SELECT *, level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts, file_date, line_no) AS opens
    FROM ${listener_plays} WHERE level IS NOT NULL
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY user_id ORDER BY ts, file_date, line_no)::INTEGER AS version
    FROM marked
)
SELECT user_id, version, level, min(start_time) AS valid_from,
       lead(min(start_time)) OVER (PARTITION BY user_id ORDER BY version) AS valid_to, count(*) AS plays
FROM numbered GROUP BY user_id, version, level
