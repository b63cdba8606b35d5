SELECT lower(hex(address)) AS address, labelled FROM (SELECT DISTINCT s.sender AS address, l.address IS NOT NULL AS labelled
     FROM raw_swaps s LEFT JOIN address_labels l ON l.address = s.sender
     WHERE l.address IS NULL OR l.is_contract = false)
