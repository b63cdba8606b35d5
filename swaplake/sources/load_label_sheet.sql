WITH p AS (
    SELECT lower(regexp_replace(trim(address), '^(0[xX]|\\[xX])', '')) AS a, label,
           CASE WHEN trim(flow_source) = '' THEN NULL ELSE trim(flow_source) END AS flow_source,
           CASE lower(trim(is_contract)) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_contract
    FROM label_sheet),
v AS (SELECT *, count(*) OVER (PARTITION BY a) AS n FROM p WHERE regexp_full_match(a, '[0-9a-f]{40}'))
SELECT a AS address, label, flow_source, is_contract FROM v WHERE n = 1
