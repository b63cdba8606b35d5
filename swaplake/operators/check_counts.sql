WITH c AS (
    SELECT (SELECT count(*) FROM (SELECT DISTINCT tx_hash, log_index FROM raw_swaps)) AS raw_swaps,
           (SELECT count(*) FROM facts) AS facts)
SELECT 'counts' AS "check",
       CASE WHEN raw_swaps = 0 OR facts = 0 THEN 'fail' WHEN facts < raw_swaps THEN 'warn' ELSE 'ok' END AS status,
       raw_swaps > 0 AND facts > 0 AS passed, raw_swaps, facts
FROM c
