SELECT pool_address, amount0, amount1, price0_usd, price1_usd FROM facts
WHERE block_time >= TIMESTAMP '2026-07-23 00:00:00'
