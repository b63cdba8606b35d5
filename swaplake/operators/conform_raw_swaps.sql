SELECT block_time, block_number, lower(hex(tx_hash)) AS tx_hash, log_index,
       lower(hex(pool_address)) AS pool_address, lower(hex(token0)) AS token0, lower(hex(token1)) AS token1,
       amount0, amount1, lower(hex(sender)) AS sender, lower(hex(origin)) AS origin, created_at,
       CASE WHEN block_time IS NULL THEN 'block_time' WHEN block_number IS NULL THEN 'block_number'
            WHEN tx_hash IS NULL OR octet_length(tx_hash) <> 32 THEN 'tx_hash'
            WHEN log_index IS NULL THEN 'log_index'
            WHEN pool_address IS NULL OR octet_length(pool_address) <> 32 THEN 'pool_address'
            WHEN token0 IS NULL OR octet_length(token0) <> 20 THEN 'token0'
            WHEN token1 IS NULL OR octet_length(token1) <> 20 THEN 'token1'
            WHEN amount0 IS NULL THEN 'amount0' WHEN amount1 IS NULL THEN 'amount1'
            WHEN sender IS NULL OR octet_length(sender) <> 20 THEN 'sender'
            WHEN origin IS NOT NULL AND octet_length(origin) <> 20 THEN 'origin' END AS reject_reason
FROM raw_swaps
