SELECT max(block_time) AS latest_block_time FROM raw_swaps
