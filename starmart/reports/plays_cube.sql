SELECT grouping(level, gender, decade)::INTEGER AS totalled, level, gender, decade, count(*) AS plays,
       count(DISTINCT user_id) AS listeners
FROM (
    SELECT p.user_id, p.level, u.gender, CASE WHEN s.year > 0 THEN s.year // 10 * 10 END AS decade
    FROM stored_plays p LEFT JOIN stored_users u USING (user_id) LEFT JOIN stored_songs s USING (song_id)
)
GROUP BY CUBE (level, gender, decade)
HAVING count(*) > 0
