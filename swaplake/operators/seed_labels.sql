WITH seeds(address, label, flow_source, is_contract) AS (VALUES
    (unhex('418601666274f42cf96ba75ba5222d0cc12fcb23'), 'Router Alpha', 'Aggregator', true),
    (unhex('d1f1ecaf5428a1a59559b4f95ecec8621da278ff'), 'Router Beta', 'Aggregator', true),
    (unhex('a0ef3addc6a1e1208a5ac95ab0d74701cd52aa07'), 'Router Zeta', 'Aggregator', true))
SELECT lower(hex(address)) AS address, label, flow_source, is_contract, created_at, updated_at
FROM address_labels
UNION ALL
SELECT lower(hex(address)), label, flow_source, is_contract, TIMESTAMP '2026-07-30 00:00:00',
       TIMESTAMP '2026-07-30 00:00:00'
FROM seeds WHERE address NOT IN (SELECT address FROM address_labels)
