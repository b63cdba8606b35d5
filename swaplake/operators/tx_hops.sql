WITH busiest AS (
    SELECT tx_hash FROM facts GROUP BY tx_hash ORDER BY count(*) DESC, tx_hash LIMIT 1)
SELECT log_index, hop_index FROM facts WHERE tx_hash IN (SELECT tx_hash FROM busiest)
ORDER BY log_index
