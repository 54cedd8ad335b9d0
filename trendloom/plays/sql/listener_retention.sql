WITH weeks AS (
    SELECT userid, CAST(date_trunc('week', start_time) AS DATE) AS week FROM {{plays}}
), cohorts AS (
    SELECT userid, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_users
    FROM weeks
    GROUP BY userid
)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since,
       count(DISTINCT userid) AS active_users, cohort_users, active_users / cohort_users AS retention
FROM weeks JOIN cohorts USING (userid)
GROUP BY cohort_week, weeks_since, cohort_users
