WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', play_date)::DATE AS week FROM ${listener_plays}
), cohorts AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks GROUP BY user_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later, count(*) AS listeners, cohort_size,
       count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (user_id) GROUP BY cohort_week, weeks_later, cohort_size
