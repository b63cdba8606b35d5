WITH r AS (
    SELECT count(*) AS total,
           count(*) FILTER (WHERE price0_usd > 0) AS p0,
           count(*) FILTER (WHERE price1_usd > 0) AS p1,
           count(*) FILTER (WHERE gas_used > 0) AS g
    FROM facts)
SELECT 'enrichment' AS "check", CASE WHEN total > 0 THEN 'ok' ELSE 'fail' END AS status,
       total > 0 AS passed, total,
       CASE WHEN total > 0 THEN round(100.0 * p0 / total, 2) END AS pct_price0,
       CASE WHEN total > 0 THEN round(100.0 * p1 / total, 2) END AS pct_price1,
       CASE WHEN total > 0 THEN round(100.0 * g / total, 2) END AS pct_gas
FROM r
