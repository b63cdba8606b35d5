SELECT lower(hex(tx_hash)) AS tx_hash, gas_used, gas_price, created_at FROM tx_gas
UNION ALL
SELECT lower(hex(r.tx_hash)), r.gas_used, r.gas_price, TIMESTAMP '2026-07-30 00:00:00' FROM receipts r
WHERE r.tx_hash IN (SELECT tx_hash FROM raw_swaps) AND r.tx_hash NOT IN (SELECT tx_hash FROM tx_gas)
