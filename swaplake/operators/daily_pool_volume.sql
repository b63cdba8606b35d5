WITH v AS (SELECT f.*, CASE WHEN f.price0_usd > 0 AND d0.decimals IS NOT NULL
               THEN abs(f.amount0)::DOUBLE / pow(10, d0.decimals) * f.price0_usd::DOUBLE
          WHEN f.price1_usd > 0 AND d1.decimals IS NOT NULL
               THEN abs(f.amount1)::DOUBLE / pow(10, d1.decimals) * f.price1_usd::DOUBLE END AS usd
    FROM facts f
    LEFT JOIN tokens d0 ON lower(hex(d0.address)) = f.token0
    LEFT JOIN tokens d1 ON lower(hex(d1.address)) = f.token1)
SELECT pool_address, CAST(block_time AS DATE) AS block_date, count(*) AS swaps,
       count(*) FILTER (WHERE usd IS NULL) AS unpriced_swaps,
       coalesce(sum(usd), 0.0) AS volume_usd
FROM v WHERE block_time >= TIMESTAMP '2026-05-01 00:00:00'
GROUP BY 1, 2
