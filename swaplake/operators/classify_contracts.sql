SELECT lower(hex(address)) AS address, octet_length(code)::INTEGER AS code_bytes,
       octet_length(code) >= 3 AS is_contract,
       CASE WHEN octet_length(code) >= 3 THEN 'Contract' ELSE 'EOA' END AS flow_source
FROM account_code
