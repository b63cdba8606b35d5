SELECT * FROM facts ORDER BY block_time DESC, tx_hash, log_index LIMIT 100
