SELECT flow_source, hop_index, count(*) AS facts, count(gas_used) AS with_gas,
       min(gas_used) AS min_gas, avg(gas_used) AS avg_gas, max(gas_used) AS max_gas
FROM facts GROUP BY 1, 2
