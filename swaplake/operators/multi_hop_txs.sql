SELECT tx_hash, count(*) AS swaps FROM facts GROUP BY tx_hash HAVING count(*) > 1
