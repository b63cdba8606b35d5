SELECT trader, flow_source, sum(amount0)::DECIMAL(38,0) AS sum_amount0,
       sum(amount1)::DECIMAL(38,0) AS sum_amount1, count(*) AS swaps
FROM facts GROUP BY 1, 2
ORDER BY sum_amount0 DESC, trader, flow_source LIMIT 10
