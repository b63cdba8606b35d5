WITH s AS (
    SELECT s.pool_address, CAST(s.block_time AS DATE) AS block_date,
           abs(s.amount0)::DOUBLE / pow(10, t0.decimals) AS v0,
           abs(s.amount1)::DOUBLE / pow(10, t1.decimals) AS v1
    FROM (SELECT * EXCLUDE (rk) FROM (
        SELECT *, row_number() OVER (PARTITION BY tx_hash, log_index ORDER BY created_at NULLS LAST, block_time, block_number, pool_address, token0, token1, amount0, amount1, sender, origin NULLS LAST) AS rk
        FROM raw_swaps) WHERE rk = 1) s JOIN tokens t0 ON t0.address = s.token0 JOIN tokens t1 ON t1.address = s.token1
    WHERE s.amount0 <> 0 AND s.amount1 <> 0 AND t0.decimals IS NOT NULL AND t1.decimals IS NOT NULL)
SELECT lower(hex(pool_address)) AS pool_address, block_date, count(*) AS swaps,
       sum(v0) AS volume0, sum(v1) AS volume1, sum(v1) / sum(v0) AS rate
FROM s GROUP BY 1, 2
