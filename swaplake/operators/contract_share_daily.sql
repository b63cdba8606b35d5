SELECT CAST(block_time AS DATE) AS block_date, count(*) AS facts,
       count(*) FILTER (WHERE is_contract) AS contract_facts,
       (count(*) FILTER (WHERE is_contract))::DOUBLE / count(*) AS contract_share,
       count(DISTINCT trader) AS traders
FROM facts GROUP BY 1
