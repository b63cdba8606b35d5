SELECT lower(hex(c.address)) AS address, lower(hex(c.code)) AS code,
       octet_length(c.code)::INTEGER AS code_bytes
FROM account_code c WHERE c.address IN (SELECT address FROM (SELECT DISTINCT s.sender AS address, l.address IS NOT NULL AS labelled
     FROM raw_swaps s LEFT JOIN address_labels l ON l.address = s.sender
     WHERE l.address IS NULL OR l.is_contract = false))
