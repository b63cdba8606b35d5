SELECT CAST(block_time AS DATE) AS block_date, count(*) AS row_count,
       count(*) FILTER (WHERE created_at IS NULL) AS no_created_at,
       count(*) FILTER (WHERE epoch_us(created_at) - epoch_us(block_time) > 3600000000) AS late_rows,
       max((epoch_us(created_at) - epoch_us(block_time)) / 3600000000.0) AS max_lag_hours
FROM raw_swaps GROUP BY 1
