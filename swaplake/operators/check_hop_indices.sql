WITH r AS (
    SELECT tx_hash, hop_index,
           row_number() OVER (PARTITION BY tx_hash ORDER BY log_index) AS rk,
           count(*) OVER (PARTITION BY tx_hash) AS n
    FROM facts),
a AS (SELECT count(DISTINCT tx_hash) FILTER (WHERE n > 1) AS multi_hop_txs,
             count(*) FILTER (WHERE hop_index IS NULL OR hop_index <> rk) AS mismatches FROM r)
SELECT 'hop_indices' AS "check", CASE WHEN mismatches = 0 THEN 'ok' ELSE 'fail' END AS status,
       mismatches = 0 AS passed, multi_hop_txs, mismatches
FROM a
