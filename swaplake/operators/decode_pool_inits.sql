WITH sel AS (
    SELECT * FROM swap_logs
    WHERE chain_id = 130 AND block_number >= 1000000
      AND address = unhex('53d71312de7dd277633d013b5e9872e66b62486b')
      AND topics[1] = unhex('e8370b7492c0d24a002cf61cd3f463fa6ebdcf42ae972e4524930d849083cbca')
      AND len(topics) = 4 AND octet_length(data) = 160),
d AS (SELECT lower(hex(topics[2])) AS id, substr(lower(hex(topics[3])), 25) AS token0,
             substr(lower(hex(topics[4])), 25) AS token1,
             ('0x' || substr(hex(data), 49, 16))::BIGINT::INTEGER AS fee_bps,
             ('0x' || substr(hex(data), 113, 16))::UBIGINT::BIGINT::INTEGER AS tick_spacing,
             nullif(substr(lower(hex(data)), 153, 40), repeat('0', 40)) AS hooks,
             block_number AS created_block,
             row_number() OVER (PARTITION BY topics[2] ORDER BY block_number, log_index) AS rk
      FROM sel)
SELECT id, token0, token1, fee_bps, tick_spacing, hooks, created_block FROM d WHERE rk = 1
