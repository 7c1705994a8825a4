SELECT *,
       ends_with(path, '.json') AND NOT contains(path, '.ipynb_checkpoints') AS is_read,
       coalesce(regexp_full_match(line, '[ \t\r\n]*'), true) AS is_blank,
       CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_object
FROM (SELECT 'log' AS source, * FROM log_lines UNION ALL SELECT 'song', * FROM song_lines)
