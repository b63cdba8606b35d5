SELECT lower(hex(tx_hash)) AS tx_hash, block_time, lower(hex(pool_address)) AS pool_address,
       amount0, amount1, lower(hex(sender)) AS sender
FROM (SELECT * EXCLUDE (rk) FROM (
        SELECT *, row_number() OVER (PARTITION BY tx_hash, log_index ORDER BY created_at NULLS LAST, block_time, block_number, pool_address, token0, token1, amount0, amount1, sender, origin NULLS LAST) AS rk
        FROM raw_swaps) WHERE rk = 1) s WHERE pool_address IN (unhex('e7028733f0bed28d3210c0e7e772972244c4d52a9de44bf5de02f6067bd2c249'), unhex('8c3392fa9f71e239f508211c35628d06e27beb69d1eae8e3f05499aeebbcc89d'))
