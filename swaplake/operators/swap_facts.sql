-- Enriched facts of the two target pools, written independently of the Spark
-- plan in DuckDB SQL over tables registered under their own names. Ids are
-- lower-case hex. Used as a cross-check of the enrichment.
WITH target AS (
    SELECT *,
           row_number() OVER (PARTITION BY tx_hash, log_index
                              ORDER BY created_at NULLS LAST, block_time, block_number, pool_address, token0, token1, amount0, amount1, sender, origin NULLS LAST) AS copy_rank
    FROM raw_swaps
    WHERE pool_address IN (
        unhex('e7028733f0bed28d3210c0e7e772972244c4d52a9de44bf5de02f6067bd2c249'),
        unhex('8c3392fa9f71e239f508211c35628d06e27beb69d1eae8e3f05499aeebbcc89d'))
), swaps AS (
    SELECT *, row_number() OVER (PARTITION BY tx_hash ORDER BY log_index) AS hop_index
    FROM target
    WHERE copy_rank = 1
), prices AS (
    SELECT DISTINCT price_date, token_address, price_usd FROM token_prices
)
SELECT s.block_time,
       lower(hex(s.tx_hash)) AS tx_hash,
       s.log_index,
       lower(hex(s.pool_address)) AS pool_address,
       lower(hex(s.token0)) AS token0,
       lower(hex(s.token1)) AS token1,
       s.amount0,
       s.amount1,
       coalesce(p0.price_usd, 0)::DECIMAL(20, 8) AS price0_usd,
       coalesce(p1.price_usd, 0)::DECIMAL(20, 8) AS price1_usd,
       lower(hex(s.sender)) AS trader,
       coalesce(l.is_contract, false) AS is_contract,
       coalesce(l.flow_source, 'Other') AS flow_source,
       s.hop_index::INTEGER AS hop_index,
       g.gas_used
FROM swaps s
LEFT JOIN tx_gas g ON g.tx_hash = s.tx_hash
LEFT JOIN prices p0 ON p0.token_address = s.token0 AND p0.price_date = CAST(s.block_time AS DATE)
LEFT JOIN prices p1 ON p1.token_address = s.token1 AND p1.price_date = CAST(s.block_time AS DATE)
LEFT JOIN address_labels l ON l.address = s.sender
