SELECT block_time, lower(hex(tx_hash)) AS tx_hash, log_index, lower(hex(token0)) AS token0,
       lower(hex(token1)) AS token1, amount0, amount1, lower(hex(sender)) AS sender,
       lower(hex(origin)) AS origin
FROM (SELECT * EXCLUDE (rk) FROM (
        SELECT *, row_number() OVER (PARTITION BY tx_hash, log_index ORDER BY created_at NULLS LAST, block_time, block_number, pool_address, token0, token1, amount0, amount1, sender, origin NULLS LAST) AS rk
        FROM raw_swaps) WHERE rk = 1) s WHERE pool_address = unhex('e7028733f0bed28d3210c0e7e772972244c4d52a9de44bf5de02f6067bd2c249')
ORDER BY block_time DESC, tx_hash, log_index LIMIT 10
