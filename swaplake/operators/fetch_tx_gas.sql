SELECT lower(hex(r.tx_hash)) AS tx_hash, r.gas_used, r.gas_price FROM receipts r
WHERE r.tx_hash IN (SELECT tx_hash FROM raw_swaps) AND r.tx_hash NOT IN (SELECT tx_hash FROM tx_gas)
