WITH active AS (SELECT DISTINCT user_id, play_date FROM ${listener_plays})
SELECT d.play_date,
       count(DISTINCT user_id) FILTER (a.play_date = d.play_date) AS listeners_1d,
       count(DISTINCT user_id) FILTER (a.play_date > d.play_date - 7) AS listeners_7d,
       count(DISTINCT user_id) AS listeners_28d
FROM (SELECT DISTINCT play_date FROM active) d JOIN active a ON a.play_date BETWEEN d.play_date - 27 AND d.play_date
GROUP BY d.play_date
