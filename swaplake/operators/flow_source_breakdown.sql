SELECT flow_source, count(*) AS swaps,
       count(*) FILTER (WHERE is_contract) AS contract_swaps
FROM facts GROUP BY flow_source ORDER BY swaps DESC, flow_source
