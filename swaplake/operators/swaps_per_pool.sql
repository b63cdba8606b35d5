WITH targets AS (
    SELECT unhex('e7028733f0bed28d3210c0e7e772972244c4d52a9de44bf5de02f6067bd2c249') AS id, 'Hooked' AS pool_name UNION ALL SELECT unhex('8c3392fa9f71e239f508211c35628d06e27beb69d1eae8e3f05499aeebbcc89d'), 'Static')
SELECT lower(hex(t.id)) AS pool_address, t.pool_name,
       (SELECT count(*) FROM (SELECT DISTINCT tx_hash, log_index FROM raw_swaps r
                              WHERE r.pool_address = t.id)) AS swaps
FROM targets t
