WITH gaps AS (
    SELECT token0 AS token_address, CAST(block_time AS DATE) AS block_date, tx_hash, log_index
    FROM facts WHERE price0_usd = 0
    UNION
    SELECT token1, CAST(block_time AS DATE), tx_hash, log_index FROM facts WHERE price1_usd = 0)
SELECT g.token_address, g.block_date, count(*) AS swaps,
       g.token_address IN (SELECT lower(hex(token_address)) FROM token_prices) AS has_price_row
FROM gaps g GROUP BY 1, 2
