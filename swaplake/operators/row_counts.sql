SELECT (SELECT count(*) FROM raw_swaps) AS raw_rows,
       (SELECT count(*) FROM (SELECT DISTINCT tx_hash, log_index FROM raw_swaps)) AS raw_swaps,
       (SELECT count(*) FROM facts) AS facts
