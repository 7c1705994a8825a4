WITH applied AS (
    SELECT * FROM ${plays} WHERE user_id IS NOT NULL
), earliest AS (
    SELECT DISTINCT ON (user_id) user_id, firstname, lastname, gender FROM applied ORDER BY file_date, line_no
), latest AS (
    SELECT DISTINCT ON (user_id) user_id, level, line_no FROM applied ORDER BY file_date DESC, line_no DESC
), everyone AS (
    SELECT * FROM stored_users UNION ALL SELECT *, NULL FROM earliest ANTI JOIN stored_users USING (user_id)
)
SELECT user_id, first_name, last_name, gender,
       CASE WHEN line_no IS NULL THEN everyone.level ELSE latest.level END AS level
FROM everyone LEFT JOIN latest USING (user_id)
