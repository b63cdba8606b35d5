WITH targets AS (SELECT unhex('e7028733f0bed28d3210c0e7e772972244c4d52a9de44bf5de02f6067bd2c249') AS id UNION ALL SELECT unhex('8c3392fa9f71e239f508211c35628d06e27beb69d1eae8e3f05499aeebbcc89d')),
c AS (SELECT count(*) FILTER (WHERE id IN (SELECT pool_address FROM raw_swaps)) AS covered,
             count(*) FILTER (WHERE id NOT IN (SELECT pool_address FROM raw_swaps)) AS missing
      FROM targets)
SELECT 'pool_coverage' AS "check", CASE WHEN missing = 0 THEN 'ok' ELSE 'fail' END AS status,
       missing = 0 AS passed, covered, missing FROM c
