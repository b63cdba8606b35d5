WITH m AS (SELECT (epoch(TIMESTAMP '2026-07-30 00:00:00') - epoch(max(block_time))) / 3600.0 AS age_hours
           FROM raw_swaps)
SELECT 'freshness' AS "check", CASE WHEN age_hours <= 24 THEN 'ok' ELSE 'fail' END AS status,
       coalesce(age_hours <= 24, false) AS passed, age_hours FROM m
