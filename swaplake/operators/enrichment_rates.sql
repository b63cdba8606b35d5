SELECT total, with_price0,
       CASE WHEN total > 0 THEN round(100.0 * with_price0 / total, 2) END AS pct_price0,
       with_price1,
       CASE WHEN total > 0 THEN round(100.0 * with_price1 / total, 2) END AS pct_price1,
       with_gas,
       CASE WHEN total > 0 THEN round(100.0 * with_gas / total, 2) END AS pct_gas
FROM (SELECT count(*) AS total,
             count(*) FILTER (WHERE price0_usd > 0) AS with_price0,
             count(*) FILTER (WHERE price1_usd > 0) AS with_price1,
             count(*) FILTER (WHERE gas_used > 0) AS with_gas
      FROM facts)
