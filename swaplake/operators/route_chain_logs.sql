SELECT DISTINCT lower(hex(tx_hash)) AS tx_hash, log_index, block_number,
       CASE WHEN topics[1] = unhex('70732bf8d2723815c76a5ea16fc78bcd78f4757d19e94abcefdcf68d49c8307e') THEN 'Swap'
            WHEN topics[1] = unhex('e8370b7492c0d24a002cf61cd3f463fa6ebdcf42ae972e4524930d849083cbca') THEN 'Initialize'
            WHEN topics[1] = unhex('f88e469044974bd748d1b74695555884bcec2a7d13000f1eb44503953e5b2b56') THEN 'ModifyLiquidity'
            ELSE 'unknown' END AS event,
       coalesce(len(topics), 0)::INTEGER AS topic_count, octet_length(data)::INTEGER AS data_bytes
FROM swap_logs
WHERE chain_id = 130 AND block_number >= 1000000
  AND address = unhex('53d71312de7dd277633d013b5e9872e66b62486b')
