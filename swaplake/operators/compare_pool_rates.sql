WITH s AS (SELECT *, abs(amount1)::DOUBLE / abs(amount0)::DOUBLE AS rate
    FROM facts WHERE amount0 <> 0 AND amount1 <> 0),
r AS (SELECT DISTINCT ON (pool_address, block_time) pool_address AS pool, block_time AS at, rate AS rival
    FROM s ORDER BY pool_address, block_time, tx_hash DESC, log_index DESC),
p AS (SELECT DISTINCT pool_address FROM s),
both_pools AS (SELECT a.pool_address, b.pool_address AS other FROM p a JOIN p b ON a.pool_address <> b.pool_address),
o AS (SELECT s.*, other FROM s LEFT JOIN both_pools USING (pool_address)),
m AS (SELECT o.pool_address, block_time, abs(amount0)::DOUBLE AS size0,
        CASE WHEN amount0 > 0 THEN rival / rate ELSE rate / rival END - 1 AS gain
    FROM o ASOF LEFT JOIN r ON o.other = r.pool AND o.block_time > r.at)
SELECT pool_address, CAST(block_time AS DATE) AS block_date, count(*) AS swaps, count(gain) AS compared,
       avg(gain) AS mean_gain, sum(gain * size0) / sum(size0) FILTER (gain IS NOT NULL) AS weighted_gain
FROM m GROUP BY 1, 2
