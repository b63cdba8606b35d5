WITH s AS (SELECT sender, count(*) AS n FROM (SELECT DISTINCT sender, tx_hash, log_index FROM raw_swaps)
           GROUP BY sender)
SELECT CASE WHEN l.address IS NULL THEN 'unlabelled' WHEN l.is_contract THEN 'contract'
            WHEN NOT l.is_contract THEN 'not_contract' ELSE 'unknown' END AS status,
       count(*) AS senders, sum(n)::BIGINT AS swaps
FROM s LEFT JOIN address_labels l ON l.address = s.sender GROUP BY 1
