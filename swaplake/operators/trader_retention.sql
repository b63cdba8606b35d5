WITH weeks AS (SELECT DISTINCT trader, CAST(date_trunc('week', block_time) AS DATE) AS week FROM facts),
cohorts AS (SELECT trader, min(week) AS cohort_week FROM weeks GROUP BY trader),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, cohort_size,
       count(*) AS active, count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (trader) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, weeks_later, cohort_size
