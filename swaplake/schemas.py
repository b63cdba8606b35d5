"""Explicit schemas of every stored table and landed input.

Ids are raw bytes; times are ``timestamp_ntz`` in UTC; amounts are signed
base units in ``decimal(38,0)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

B = T.BinaryType()
TS = T.TimestampNTZType()
AMOUNT = T.DecimalType(38, 0)
PRICE = T.DecimalType(20, 8)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SWAPS = _schema(
    ("block_time", TS), ("block_number", T.LongType()), ("tx_hash", B),
    ("log_index", T.IntegerType()), ("pool_address", B), ("token0", B), ("token1", B),
    ("amount0", AMOUNT), ("amount1", AMOUNT), ("sender", B), ("origin", B),
    ("created_at", TS),
)

TX_GAS = _schema(("tx_hash", B), ("gas_used", T.LongType()), ("gas_price", T.LongType()),
                 ("created_at", TS))

RECEIPTS = _schema(("tx_hash", B), ("block_number", T.LongType()), ("gas_used", T.LongType()),
                   ("gas_price", T.LongType()))

ADDRESS_LABELS = _schema(
    ("address", B), ("label", T.StringType()), ("flow_source", T.StringType()),
    ("is_contract", T.BooleanType()), ("created_at", TS), ("updated_at", TS),
)

LABEL_SHEET = _schema(("address", T.StringType()), ("label", T.StringType()),
                      ("flow_source", T.StringType()), ("is_contract", T.StringType()))

ACCOUNT_CODE = _schema(("address", B), ("code", B))

TOKEN_PRICES = _schema(("price_date", T.DateType()), ("token_address", B),
                       ("price_usd", PRICE), ("created_at", TS))

POOLS = _schema(
    ("id", B), ("token0", B), ("token1", B), ("fee_bps", T.IntegerType()),
    ("tick_spacing", T.IntegerType()), ("hooks", B), ("created_block", T.LongType()),
)

TOKENS = _schema(("address", B), ("symbol", T.StringType()), ("name", T.StringType()),
                 ("decimals", T.IntegerType()))

SWAP_LOGS = _schema(
    ("chain_id", T.IntegerType()), ("block_number", T.LongType()), ("block_time", TS),
    ("tx_hash", B), ("log_index", T.IntegerType()), ("address", B),
    ("topics", T.ArrayType(B, True)), ("data", B), ("origin", B),
)

SWAP_RESPONSES = _schema(("response_id", T.LongType()), ("fetched_at", TS),
                         ("http_status", T.IntegerType()), ("body", T.StringType()))

# Replies recorded from outside services, one row per attempt.
NODE_REPLIES = _schema(("tx_hash", B), ("method", T.StringType()), ("attempt", T.IntegerType()),
                       ("http_status", T.IntegerType()), ("body", T.StringType()))

API_REQUESTS = _schema(("request_id", T.LongType()), ("pool_address", B), ("from_time", TS),
                       ("to_time", TS))

API_REPLIES = _schema(("request_id", T.LongType()), ("page", T.IntegerType()),
                      ("attempt", T.IntegerType()), ("fetched_at", TS),
                      ("http_status", T.IntegerType()), ("body", T.StringType()))

# An ordered log of changes to receipts, labels and prices.
CHANGES = _schema(
    ("change_id", T.LongType()), ("changed_at", TS), ("kind", T.StringType()), ("id", B),
    ("gas_used", T.LongType()), ("gas_price", T.LongType()), ("label", T.StringType()),
    ("flow_source", T.StringType()), ("is_contract", T.BooleanType()),
    ("price_date", T.DateType()), ("price_usd", PRICE),
)

SWAP_FACTS = _schema(
    ("block_time", TS), ("tx_hash", B), ("log_index", T.IntegerType()), ("pool_address", B),
    ("token0", B), ("token1", B), ("amount0", AMOUNT), ("amount1", AMOUNT),
    ("price0_usd", PRICE), ("price1_usd", PRICE), ("trader", B),
    ("is_contract", T.BooleanType()), ("flow_source", T.StringType()),
    ("hop_index", T.IntegerType()), ("gas_used", T.LongType()),
)

TABLES = {
    "raw_swaps": RAW_SWAPS,
    "tx_gas": TX_GAS,
    "receipts": RECEIPTS,
    "address_labels": ADDRESS_LABELS,
    "label_sheet": LABEL_SHEET,
    "account_code": ACCOUNT_CODE,
    "token_prices": TOKEN_PRICES,
    "pools": POOLS,
    "tokens": TOKENS,
    "swap_logs": SWAP_LOGS,
    "swap_responses": SWAP_RESPONSES,
    "node_replies": NODE_REPLIES,
    "api_requests": API_REQUESTS,
    "api_replies": API_REPLIES,
    "next_swaps": RAW_SWAPS,
    "next_changes": CHANGES,
}
