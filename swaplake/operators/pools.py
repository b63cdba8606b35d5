"""Pool descriptions: tokens as nested objects, fee and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swaplake.functions.hex import hex_bytes, to_hex
from swaplake.operators.reports import pool_totals
from swaplake.operators.sizing import broadcast_if_small


def _token_struct(prefix: str) -> F.Column:
    return F.struct(to_hex(F.col(f"{prefix}_key")).alias("address"),
                    F.col(f"{prefix}_symbol").alias("symbol"),
                    F.col(f"{prefix}_name").alias("name"))


def pool_tokens(pools: DataFrame, tokens: DataFrame) -> DataFrame:
    """Each pool with its two tokens as (address, symbol, name) structs; a
    token missing from ``tokens`` keeps its address with NULL text."""
    dims = broadcast_if_small(tokens.select("address", "symbol", "name"))
    out = pools.select("id", "fee_bps", F.col("token0").alias("t0_key"),
                       F.col("token1").alias("t1_key"))
    for p in ("t0", "t1"):
        d = dims.select(F.col("address").alias(f"{p}_addr"), F.col("symbol").alias(f"{p}_symbol"),
                        F.col("name").alias(f"{p}_name"))
        out = out.join(d, F.col(f"{p}_key") == F.col(f"{p}_addr"), "left")
    return out.select(to_hex("id").alias("id"), _token_struct("t0").alias("token0"),
                      _token_struct("t1").alias("token1"), "fee_bps")


def pool_metadata(pools: DataFrame, tokens: DataFrame, facts: DataFrame, pool_id: str) -> DataFrame:
    """One pool (no row if unknown): tokens, fee, fact count and USD volume."""
    key = F.lit(hex_bytes(pool_id))
    one = pool_tokens(pools.where(F.col("id") == key), tokens)
    totals = (pool_totals(facts.where(F.col("pool_address") == key), tokens)
              .select(to_hex("pool_address").alias("id"), "total_swap_count", "total_volume_usd"))
    return (one.join(totals, "id", "left")
            .select("id", "token0", "token1", "fee_bps",
                    F.coalesce(F.col("total_swap_count"), F.lit(0)).cast("long")
                    .alias("total_swap_count"),
                    F.coalesce(F.col("total_volume_usd"), F.lit(0.0)).alias("total_volume_usd")))
