"""Fixed identifiers and defaults of the deployment, as lower-case hex text.

Every job takes these as parameters; the values here are only the defaults.
"""

from __future__ import annotations

import datetime as dt

# Target pools: the hooked pool and the static pool.
HOOKED_POOL = "e7028733f0bed28d3210c0e7e772972244c4d52a9de44bf5de02f6067bd2c249"
STATIC_POOL = "8c3392fa9f71e239f508211c35628d06e27beb69d1eae8e3f05499aeebbcc89d"
TARGET_POOLS = (HOOKED_POOL, STATIC_POOL)
POOL_NAMES = {HOOKED_POOL: "Hooked", STATIC_POOL: "Static"}

# Chain log selection: chain id, first block and the pool manager contract.
CHAIN_ID = 130
START_BLOCK = 1_000_000
MANAGER_CONTRACT = "53d71312de7dd277633d013b5e9872e66b62486b"

# Event topic ids (first topic of a log) for the three pool manager events.
SWAP_TOPIC = "70732bf8d2723815c76a5ea16fc78bcd78f4757d19e94abcefdcf68d49c8307e"
INITIALIZE_TOPIC = "e8370b7492c0d24a002cf61cd3f463fa6ebdcf42ae972e4524930d849083cbca"
MODIFY_LIQUIDITY_TOPIC = "f88e469044974bd748d1b74695555884bcec2a7d13000f1eb44503953e5b2b56"
EVENT_TOPICS = {
    "Swap": SWAP_TOPIC,
    "Initialize": INITIALIZE_TOPIC,
    "ModifyLiquidity": MODIFY_LIQUIDITY_TOPIC,
}

# Curated seed labels: (address, label, flow_source, is_contract).
SEED_LABELS = (
    ("418601666274f42cf96ba75ba5222d0cc12fcb23", "Router Alpha", "Aggregator", True),
    ("d1f1ecaf5428a1a59559b4f95ecec8621da278ff", "Router Beta", "Aggregator", True),
    ("a0ef3addc6a1e1208a5ac95ab0d74701cd52aa07", "Router Zeta", "Aggregator", True),
)

# Constant USD prices used by the snapshot enrichment: BTCX and ETHX.
STATIC_PRICES = {
    "778f0c7df094541a8c82377b08e0a61e3af96a67": 95000.0,
    "66ec792718cb9ad4c4c7c787a0428e082e03d964": 3500.0,
}

# Default run time of the daily jobs and the freshness limit.
AS_OF = dt.datetime(2026, 7, 30, 0, 0, 0)
FRESHNESS_HOURS = 24.0
MIN_CODE_BYTES = 3

# Swaps on a full page of the query API.
API_PAGE_SWAPS = 50

# The fifteen fact columns, in export order.
FACT_COLUMNS = (
    "block_time", "tx_hash", "log_index", "pool_address", "token0", "token1",
    "amount0", "amount1", "price0_usd", "price1_usd", "trader", "is_contract",
    "flow_source", "hop_index", "gas_used",
)
