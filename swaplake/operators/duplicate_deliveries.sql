WITH k AS (
    SELECT tx_hash, log_index, count(*) AS n,
           count(DISTINCT (block_time, block_number, pool_address, token0, token1, amount0, amount1,
                           sender, coalesce(origin, ''::BLOB), origin IS NULL)) AS variants
    FROM raw_swaps GROUP BY 1, 2),
d AS (SELECT CAST(block_time AS DATE) AS block_date, tx_hash, log_index, count(*) AS on_date
      FROM raw_swaps GROUP BY 1, 2, 3)
SELECT d.block_date, sum(on_date)::BIGINT AS row_count, count(*) AS key_count,
       count(*) FILTER (WHERE k.n > 1) AS repeated_keys,
       sum(on_date)::BIGINT - count(*) AS extra_rows,
       count(*) FILTER (WHERE k.n > 1 AND k.variants > 1) AS conflicting_keys
FROM d JOIN k USING (tx_hash, log_index) GROUP BY 1
