WITH t AS (
    SELECT CAST(block_time AS DATE) AS block_date, tx_hash, max(gas_used) AS gas, count(*) AS n
    FROM facts GROUP BY 1, 2)
SELECT block_date, count(*) AS transactions, count(gas) AS with_gas, sum(gas)::BIGINT AS total_gas,
       CASE WHEN count(gas) > 0 THEN sum(gas)::DOUBLE / count(gas) END AS avg_gas,
       sum(n)::BIGINT AS facts
FROM t GROUP BY 1
