WITH p AS (
    SELECT tx_hash, pool_address AS from_pool,
           lead(pool_address) OVER (PARTITION BY tx_hash ORDER BY log_index) AS to_pool
    FROM (SELECT * EXCLUDE (rk) FROM (
        SELECT *, row_number() OVER (PARTITION BY tx_hash, log_index ORDER BY created_at NULLS LAST, block_time, block_number, pool_address, token0, token1, amount0, amount1, sender, origin NULLS LAST) AS rk
        FROM raw_swaps) WHERE rk = 1) s)
SELECT lower(hex(from_pool)) AS from_pool, lower(hex(to_pool)) AS to_pool, count(*) AS steps,
       count(DISTINCT tx_hash) AS transactions
FROM p WHERE to_pool IS NOT NULL GROUP BY 1, 2
