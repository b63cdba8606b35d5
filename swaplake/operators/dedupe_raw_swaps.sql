SELECT block_time, block_number, lower(hex(tx_hash)) AS tx_hash, log_index,
       lower(hex(pool_address)) AS pool_address, lower(hex(token0)) AS token0, lower(hex(token1)) AS token1,
       amount0, amount1, lower(hex(sender)) AS sender, lower(hex(origin)) AS origin, created_at, copies
FROM (SELECT *, row_number() OVER (PARTITION BY tx_hash, log_index ORDER BY created_at NULLS LAST, block_time, block_number, pool_address, token0, token1, amount0, amount1, sender, origin NULLS LAST) AS rk,
             count(*) OVER (PARTITION BY tx_hash, log_index) AS copies FROM raw_swaps)
WHERE rk = 1
