WITH s AS (SELECT *, abs(amount1)::DOUBLE / abs(amount0)::DOUBLE AS rate
    FROM facts WHERE amount0 <> 0 AND amount1 <> 0),
p AS (SELECT DISTINCT ON (pool_address, block_time) pool_address, block_time AS at, rate AS later
    FROM s ORDER BY pool_address, block_time, tx_hash, log_index),
m AS (SELECT s.pool_address, flow_source, abs(amount0)::DOUBLE AS size0,
        (later / rate - 1) * CASE WHEN amount0 < 0 THEN -1 ELSE 1 END AS move
    FROM s ASOF LEFT JOIN p
      ON s.pool_address = p.pool_address AND s.block_time + INTERVAL 300 SECOND <= p.at)
SELECT pool_address, flow_source, count(*) AS swaps, count(move) AS marked, avg(move) AS mean_markout,
       sum(move * size0) / sum(size0) FILTER (move IS NOT NULL) AS weighted_markout
FROM m GROUP BY pool_address, flow_source
