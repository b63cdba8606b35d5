"""Stateless snapshot enrichment and its comparison with the scheduled one.

The snapshot path recomputes everything each run: receipt gas (0 when the
receipt is missing), constant token prices from a small literal map,
labels from the hand-kept label file, and hop numbers as in the scheduled
path. Nothing is stored between runs; the result is written as a dated CSV
folder apart from the daily export.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swaplake.constants import STATIC_PRICES, TARGET_POOLS
from swaplake.functions.hex import normalize_hex, to_hex
from swaplake.functions.time import run_stamp
from swaplake.operators.enrich import target_swaps
from swaplake.operators.sizing import broadcast_if_small
from swaplake.sources.export import CSV_OPTIONS, ensure_export_columns, format_fact_text


def static_price(token: F.Column, prices: Mapping[str, float]) -> F.Column:
    """Constant USD price of a token (case-insensitive hex key), else 0."""
    if not prices:
        return F.lit(0.0)
    pairs = []
    for k, v in prices.items():
        pairs += [F.lit(k.strip().lower().removeprefix("0x")), F.lit(float(v))]
    lookup = F.try_element_at(F.create_map(*pairs), normalize_hex(to_hex(token)))
    return F.coalesce(lookup, F.lit(0.0))


def snapshot_facts(raw_swaps: DataFrame, receipts: DataFrame | None, sheet_labels: DataFrame | None,
                   prices: Mapping[str, float] = STATIC_PRICES,
                   pool_ids: Iterable[str] = TARGET_POOLS) -> DataFrame:
    """Snapshot fact rows (ids as bytes, prices as doubles)."""
    swaps = target_swaps(raw_swaps, pool_ids)
    if receipts is not None:
        gas = receipts.select("tx_hash", F.col("gas_used").alias("_gas"))
        swaps = swaps.join(gas, "tx_hash", "left")
    else:
        swaps = swaps.withColumn("_gas", F.lit(None).cast("long"))
    if sheet_labels is not None:
        labels = broadcast_if_small(sheet_labels.select(
            F.col("address").alias("_addr"), F.col("is_contract").alias("_is_contract"),
            F.col("flow_source").alias("_flow_source")))
        swaps = swaps.join(labels, F.col("sender") == F.col("_addr"), "left")
    else:
        swaps = (swaps.withColumn("_is_contract", F.lit(None).cast("boolean"))
                 .withColumn("_flow_source", F.lit(None).cast("string")))
    return swaps.select(
        "block_time", "tx_hash", "log_index", "pool_address", "token0", "token1",
        "amount0", "amount1",
        static_price(F.col("token0"), prices).alias("price0_usd"),
        static_price(F.col("token1"), prices).alias("price1_usd"),
        F.col("sender").alias("trader"),
        F.coalesce(F.col("_is_contract"), F.lit(False)).alias("is_contract"),
        F.coalesce(F.col("_flow_source"), F.lit("Other")).alias("flow_source"),
        F.col("hop_index").cast("int").alias("hop_index"),
        F.coalesce(F.col("_gas"), F.lit(0)).cast("long").alias("gas_used"))


def write_snapshot(facts: DataFrame, snapshot_root: str, as_of: dt.date | dt.datetime) -> str | None:
    """Write the snapshot CSV (header, rows by hash then log index, flags
    True/False) under a dated folder; with no rows nothing is written."""
    if facts.isEmpty():
        return None
    path = f"{snapshot_root.rstrip('/')}/{run_stamp(as_of)}"
    ordered = ensure_export_columns(facts).orderBy("tx_hash", "log_index")
    text = format_fact_text(ordered, flags=("True", "False"))
    text.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


COMPARED = ("price0_usd", "price1_usd", "is_contract", "flow_source", "hop_index", "gas_used")


def compare_paths(scheduled: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per compared column: matched keys and keys whose values differ (prices
    as numbers, NULL differs from any value, text exactly)."""
    a = scheduled.select("tx_hash", "log_index", *[F.col(c).alias(f"a_{c}") for c in COMPARED])
    b = snapshot.select("tx_hash", "log_index", *[F.col(c).alias(f"b_{c}") for c in COMPARED])
    j = a.join(b, ["tx_hash", "log_index"], "inner")

    def differs(c: str) -> F.Column:
        x, y = F.col(f"a_{c}"), F.col(f"b_{c}")
        if c.startswith("price"):
            x, y = x.cast("double"), y.cast("double")
        return ~x.eqNullSafe(y)

    agg = j.agg(F.count(F.lit(1)).alias("facts"),
                *[F.count_if(differs(c)).alias(f"d_{c}") for c in COMPARED])
    stack = ", ".join(f"'{c}', d_{c}" for c in COMPARED)
    return agg.select(F.expr(f"stack({len(COMPARED)}, {stack}) as (column_name, differing)"),
                      "facts").select("column_name", "facts", "differing")
