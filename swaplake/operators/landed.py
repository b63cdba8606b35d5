"""Reports over landed (raw) swaps, which hold repeated deliveries.

Reports that count swaps count distinct (tx_hash, log_index) keys. Where a
value of the kept copy matters, ``distinct_swaps`` keeps the first-arrived
copy through one shuffle on ``tx_hash`` (a transaction holds a handful of
rows, so no task is skewed). Per-sender and per-origin reports aggregate
with partial aggregation before any join, so a router behind a large share
of the rows is combined map-side.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from swaplake.constants import POOL_NAMES, TARGET_POOLS
from swaplake.functions.hex import hex_bytes
from swaplake.functions.time import block_date, lag_hours
from swaplake.operators.enrich import SWAP_COLUMNS, filter_pool, filter_pools, first_copies
from swaplake.operators.firsts import first_by
from swaplake.operators.sizing import broadcast_if_small

KEY = ("tx_hash", "log_index")


def distinct_swaps(raw_swaps: DataFrame) -> DataFrame:
    """One row per swap key: the copy with the earliest created_at (NULL last)."""
    return first_copies(raw_swaps.select(*SWAP_COLUMNS))


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Put one-row aggregates side by side without a join: union them with
    the other columns NULL, then keep each column's only value."""
    cols = [c for f in frames for c in f.columns]
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def row_counts(raw_swaps: DataFrame, facts: DataFrame) -> DataFrame:
    raw = raw_swaps.agg(F.count(F.lit(1)).alias("raw_rows"),
                        F.count_distinct(*KEY).alias("raw_swaps"))
    fct = facts.agg(F.count(F.lit(1)).alias("facts"))
    return side_by_side(raw, fct)


def latest_swap(raw_swaps: DataFrame) -> DataFrame:
    return raw_swaps.agg(F.max("block_time").alias("latest_block_time"))


def target_pool_frame(spark: SparkSession, pool_ids: Iterable[str] = TARGET_POOLS) -> DataFrame:
    """The target pool parameter as a small frame: id bytes and display name."""
    rows = [(hex_bytes(p), POOL_NAMES.get(p.lower(), "Unknown")) for p in dict.fromkeys(pool_ids)]
    schema = T.StructType([T.StructField("pool_address", T.BinaryType()),
                           T.StructField("pool_name", T.StringType())])
    return spark.createDataFrame(rows, schema)


def swaps_per_pool(raw_swaps: DataFrame, pool_ids: Iterable[str] = TARGET_POOLS) -> DataFrame:
    spark = raw_swaps.sparkSession
    pool_ids = list(pool_ids)
    counts = (filter_pools(raw_swaps, pool_ids).groupBy("pool_address")
              .agg(F.count_distinct(*KEY).alias("swaps")))
    pools = F.broadcast(target_pool_frame(spark, pool_ids))
    return (pools.join(counts, "pool_address", "left")
            .select("pool_address", "pool_name",
                    F.coalesce(F.col("swaps"), F.lit(0)).cast("long").alias("swaps")))


def trader_sketches(raw_swaps: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact swaps and a mergeable HyperLogLog sketch of the senders per pool
    and day. Sketches of several days merge (``hll_union_agg``) into the
    distinct senders of the whole range without rereading rows, and repeated
    deliveries cannot change them."""
    return (raw_swaps.withColumn("block_date", block_date())
            .groupBy("pool_address", "block_date")
            .agg(F.count_distinct(*KEY).alias("swaps"),
                 F.hll_sketch_agg("sender", lg_config_k).alias("trader_sketch")))


def approx_distinct_traders(raw_swaps: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct senders per pool and day estimated from HyperLogLog sketches
    (relative standard error about 1.04 / sqrt(2^lg_config_k); small groups,
    held in the sketch's coupon lists, come out essentially exact)."""
    return trader_sketches(raw_swaps, lg_config_k).select(
        "pool_address", "block_date", "swaps",
        F.hll_sketch_estimate("trader_sketch").cast("double").alias("traders_estimate"))


def top_senders(raw_swaps: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Senders behind at least ``min_share`` of distinct swaps.

    Counts are exact: per-sender counts of distinct keys come from a hash
    aggregate with map-side combine, so even a sender with a third of all
    rows costs one pre-aggregated row per task. The total N is a one-row
    aggregate read back as one number.
    """
    keys = raw_swaps.select("sender", *KEY).distinct()
    per_sender = keys.groupBy("sender").agg(F.count(F.lit(1)).cast("double").alias("swaps_estimate"))
    total = float(raw_swaps.agg(F.count_distinct(*KEY)).first()[0])
    if total == 0:
        return per_sender.withColumn("share", F.lit(None).cast("double")).limit(0)
    return (per_sender.where(F.col("swaps_estimate") >= F.lit(min_share * total))
            .select("sender", "swaps_estimate",
                    (F.col("swaps_estimate") / F.lit(total)).alias("share")))


def conform_raw_swaps(raw_swaps: DataFrame) -> DataFrame:
    """Every input row with ``reject_reason``: NULL when valid, else the first
    column (in schema order) that is NULL or of the wrong byte width."""
    widths = {"tx_hash": 32, "pool_address": 32, "token0": 20, "token1": 20, "sender": 20}
    required = ["block_time", "block_number", "tx_hash", "log_index", "pool_address",
                "token0", "token1", "amount0", "amount1", "sender"]
    reason = None
    for col in required + ["origin"]:
        bad = F.col(col).isNull() if col != "origin" else F.lit(False)
        width = 20 if col == "origin" else widths.get(col)
        if width:
            bad = bad | (F.col(col).isNotNull() & (F.octet_length(F.col(col)) != width))
        reason = F.when(bad, F.lit(col)) if reason is None else reason.when(bad, F.lit(col))
    return raw_swaps.select(*SWAP_COLUMNS, reason.alias("reject_reason"))


def dedupe_raw_swaps(raw_swaps: DataFrame) -> DataFrame:
    """One row per key (first-arrived copy) with the number of copies."""
    return first_by(raw_swaps.select(*SWAP_COLUMNS), KEY, ["created_at"], count_as="copies")


def duplicate_deliveries(raw_swaps: DataFrame) -> DataFrame:
    """Per block date: rows, keys, repeated keys, extra rows and keys whose
    copies conflict outside created_at. A key is judged over all its copies
    and counted under each date it appears on."""
    others = [c for c in SWAP_COLUMNS if c not in ("created_at",)]
    per_date = (raw_swaps.withColumn("block_date", block_date())
                .groupBy(*KEY, "block_date")
                .agg(F.count(F.lit(1)).alias("_on_date"),
                    F.min(F.struct(*others)).alias("_low"), F.max(F.struct(*others)).alias("_high")))
    copies = Window.partitionBy(*KEY)  # a row for each date of a key
    per_key_date = per_date.select(
        "block_date", F.col("_on_date"), F.sum("_on_date").over(copies).alias("_rows"),
        (~F.min("_low").over(copies).eqNullSafe(F.max("_high").over(copies))).alias("_differ"))
    out = per_key_date.groupBy("block_date").agg(
        F.sum("_on_date").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("key_count"),
        F.count_if(F.col("_rows") > 1).alias("repeated_keys"),
        F.count_if((F.col("_rows") > 1) & F.col("_differ")).alias("conflicting_keys"))
    return out.select("block_date", "row_count", "key_count", "repeated_keys",
                      (F.col("row_count") - F.col("key_count")).alias("extra_rows"),
                      "conflicting_keys")


def late_arrivals(raw_swaps: DataFrame, threshold_hours: float = 1.0) -> DataFrame:
    lag = lag_hours("created_at", "block_time")
    return (raw_swaps.withColumn("block_date", block_date()).withColumn("_lag", lag)
            .groupBy("block_date")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_if(F.col("created_at").isNull()).alias("no_created_at"),
                 F.count_if(F.col("_lag") > threshold_hours).alias("late_rows"),
                 F.max("_lag").alias("max_lag_hours")))


def origin_flow(raw_swaps: DataFrame) -> DataFrame:
    swaps = distinct_swaps(raw_swaps).where(F.col("origin").isNotNull())
    direct = F.col("sender") == F.col("origin")
    return (swaps.groupBy("origin")
            .agg(F.count(F.lit(1)).alias("swaps"),
                 F.count_if(direct).alias("direct_swaps"),
                 F.count_if(~direct).alias("routed_swaps"),
                 F.count_distinct(F.when(~direct, F.col("sender"))).alias("senders"),
                 F.count_distinct("tx_hash").alias("transactions")))


def pool_route_pairs(raw_swaps: DataFrame) -> DataFrame:
    """Adjacent swap pairs (by log index) inside each transaction."""
    swaps = distinct_swaps(raw_swaps)
    w = Window.partitionBy("tx_hash").orderBy("log_index")
    pairs = (swaps.select("tx_hash", F.col("pool_address").alias("from_pool"),
                          F.lead("pool_address").over(w).alias("to_pool"))
             .where(F.col("to_pool").isNotNull()))
    return (pairs.groupBy("from_pool", "to_pool")
            .agg(F.count(F.lit(1)).alias("steps"),
                 F.count_distinct("tx_hash").alias("transactions")))


def hourly_pool_activity(raw_swaps: DataFrame, pool_ids: Iterable[str] = TARGET_POOLS) -> DataFrame:
    swaps = distinct_swaps(filter_pools(raw_swaps, pool_ids))
    return (swaps.withColumn("hour_of_day", F.hour("block_time").cast("int"))
            .groupBy("pool_address", "hour_of_day")
            .agg(F.count(F.lit(1)).alias("swaps"),
                 F.count_distinct("sender").alias("traders"),
                 F.count_distinct("tx_hash").alias("transactions")))


def implied_daily_prices(raw_swaps: DataFrame, tokens: DataFrame) -> DataFrame:
    """Volume-weighted daily exchange rate of token0 in token1 per pool."""
    swaps = distinct_swaps(raw_swaps).where((F.col("amount0") != 0) & (F.col("amount1") != 0))
    dims = broadcast_if_small(tokens.where(F.col("decimals").isNotNull())
                              .select("address", "decimals"))
    d0 = dims.select(F.col("address").alias("_a0"), F.col("decimals").alias("_d0"))
    d1 = dims.select(F.col("address").alias("_a1"), F.col("decimals").alias("_d1"))
    s = (swaps.join(d0, F.col("token0") == F.col("_a0"), "inner")
         .join(d1, F.col("token1") == F.col("_a1"), "inner"))
    v0 = F.abs("amount0").cast("double") / F.pow(F.lit(10.0), F.col("_d0").cast("double"))
    v1 = F.abs("amount1").cast("double") / F.pow(F.lit(10.0), F.col("_d1").cast("double"))
    out = (s.withColumn("block_date", block_date())
           .groupBy("pool_address", "block_date")
           .agg(F.count(F.lit(1)).alias("swaps"), F.sum(v0).alias("volume0"),
                F.sum(v1).alias("volume1")))
    return out.withColumn("rate", F.col("volume1") / F.col("volume0"))


def label_coverage(raw_swaps: DataFrame, address_labels: DataFrame) -> DataFrame:
    per_sender = (raw_swaps.select("sender", *KEY).distinct()
                  .groupBy("sender").agg(F.count(F.lit(1)).alias("_swaps")))
    labels = address_labels.select(F.col("address").alias("sender"), "is_contract",
                                   F.lit(True).alias("_labelled"))
    joined = per_sender.join(labels, "sender", "left")
    status = (F.when(F.col("_labelled").isNull(), "unlabelled")
              .when(F.col("is_contract"), "contract")
              .when(~F.col("is_contract"), "not_contract")
              .otherwise("unknown"))
    return (joined.withColumn("status", status).groupBy("status")
            .agg(F.count(F.lit(1)).alias("senders"), F.sum("_swaps").cast("long").alias("swaps")))


def recent_swaps(raw_swaps: DataFrame, pool_id: str, n: int = 10) -> DataFrame:
    swaps = distinct_swaps(filter_pool(raw_swaps, pool_id))
    return (swaps.orderBy(F.desc("block_time"), F.asc("tx_hash"), F.asc("log_index")).limit(n)
            .select("block_time", "tx_hash", "log_index", "token0", "token1", "amount0",
                    "amount1", "sender", "origin"))


def swaps_in_pools(raw_swaps: DataFrame, pool_ids: Iterable[str] = TARGET_POOLS) -> DataFrame:
    swaps = distinct_swaps(filter_pools(raw_swaps, pool_ids))
    return swaps.select("tx_hash", "block_time", "pool_address", "amount0", "amount1", "sender")
