WITH checks AS (
    SELECT address, octet_length(code) >= 3 AS is_contract FROM account_code
    WHERE address IN (SELECT address FROM (SELECT DISTINCT s.sender AS address, l.address IS NOT NULL AS labelled
     FROM raw_swaps s LEFT JOIN address_labels l ON l.address = s.sender
     WHERE l.address IS NULL OR l.is_contract = false)))
SELECT lower(hex(coalesce(l.address, c.address))) AS address,
       l.label,
       CASE WHEN c.address IS NULL THEN l.flow_source
            WHEN c.is_contract THEN 'Contract'
            WHEN l.address IS NOT NULL THEN coalesce(l.flow_source, 'EOA')
            ELSE 'EOA' END AS flow_source,
       CASE WHEN c.address IS NULL THEN l.is_contract ELSE c.is_contract END AS is_contract,
       CASE WHEN l.address IS NULL THEN TIMESTAMP '2026-07-30 00:00:00' ELSE l.created_at END AS created_at,
       CASE WHEN c.address IS NULL THEN l.updated_at ELSE TIMESTAMP '2026-07-30 00:00:00' END AS updated_at
FROM address_labels l FULL OUTER JOIN checks c ON c.address = l.address
