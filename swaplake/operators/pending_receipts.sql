SELECT DISTINCT lower(hex(tx_hash)) AS tx_hash FROM raw_swaps
WHERE tx_hash NOT IN (SELECT tx_hash FROM tx_gas)
