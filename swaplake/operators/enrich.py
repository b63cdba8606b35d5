"""Scheduled enrichment of target-pool swaps into fact rows.

Plan shape (one Spark job, no Python on executors):

1. Scan ``raw_swaps`` with the pool filter pushed into Parquet.
2. The first-arrived copy of each swap key, by an aggregation whose
   partial (map-side) step collapses repeated deliveries before the
   shuffle, so a flood of copies of one event cannot overload a task.
3. One shuffle on ``tx_hash`` numbers the transaction's target-pool swaps
   1..n (a transaction holds a handful of distinct swaps), and the left join
   to ``tx_gas`` on ``tx_hash`` reuses that partitioning: only the gas side
   is shuffled again.
4. Left joins to daily prices (twice, token0 and token1 on the exact UTC day)
   and to labels on the sender. Both are broadcast when a bounded count
   proves them small; otherwise they are shuffle joins whose skewed sender
   partitions (routers) adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swaplake.constants import TARGET_POOLS
from swaplake.functions.hex import hex_bytes
from swaplake.functions.time import block_date
from swaplake.operators.firsts import first_by
from swaplake.operators.sizing import broadcast_if_small

SWAP_COLUMNS = ("block_time", "block_number", "tx_hash", "log_index", "pool_address",
                "token0", "token1", "amount0", "amount1", "sender", "origin", "created_at")


def pool_literals(pool_ids: Iterable[str]) -> list[bytes]:
    return [hex_bytes(p) for p in pool_ids]


def filter_pools(df: DataFrame, pool_ids: Iterable[str] = TARGET_POOLS,
                 column: str = "pool_address") -> DataFrame:
    """Keep rows of the given pools (hex ids)."""
    return df.where(F.col(column).isin(pool_literals(pool_ids)))


def filter_pool(df: DataFrame, pool_id: str, column: str = "pool_address") -> DataFrame:
    """Keep rows of one pool."""
    return df.where(F.col(column) == F.lit(hex_bytes(pool_id)))


def first_copies(swaps: DataFrame) -> DataFrame:
    """One row per (tx_hash, log_index): the first-arrived copy (earliest
    ``created_at``, NULL last; ties broken by the other columns).

    An aggregation, not a window: repeated deliveries of one swap collapse
    on the map side before the shuffle, however many there are.
    """
    return first_by(swaps, ["tx_hash", "log_index"], ["created_at"])


def with_hop_index(swaps: DataFrame) -> DataFrame:
    """Number each transaction's swaps 1..n by ``log_index``. Run it after the
    pool filter: swaps in other pools are not hops."""
    w = Window.partitionBy("tx_hash").orderBy("log_index")
    return swaps.withColumn("hop_index", F.row_number().over(w))


def with_gas(swaps: DataFrame, tx_gas: DataFrame) -> DataFrame:
    """Left join of transaction gas; every hop carries the whole gas."""
    gas = tx_gas.select("tx_hash", "gas_used")
    return swaps.join(gas, "tx_hash", "left")


def daily_price_table(token_prices: DataFrame) -> DataFrame:
    """Prices unique on (token, day)."""
    return (token_prices.select("price_date", "token_address", "price_usd")
            .dropDuplicates(["price_date", "token_address"]))


def with_daily_prices(swaps: DataFrame, token_prices: DataFrame) -> DataFrame:
    """Two left joins on token and UTC calendar day (exact day, not as-of)."""
    prices = broadcast_if_small(daily_price_table(token_prices))
    day = block_date("block_time")
    swaps = swaps.withColumn("_day", day)
    p0 = prices.select(F.col("price_date").alias("_d0"), F.col("token_address").alias("_t0"),
                       F.col("price_usd").alias("_price0"))
    p1 = prices.select(F.col("price_date").alias("_d1"), F.col("token_address").alias("_t1"),
                       F.col("price_usd").alias("_price1"))
    out = swaps.join(p0, (F.col("token0") == F.col("_t0")) & (F.col("_day") == F.col("_d0")), "left")
    out = out.join(p1, (F.col("token1") == F.col("_t1")) & (F.col("_day") == F.col("_d1")), "left")
    return out.drop("_d0", "_t0", "_d1", "_t1", "_day")


def with_labels(swaps: DataFrame, address_labels: DataFrame, key: str = "sender") -> DataFrame:
    """Left join of the label row whose address equals the sender."""
    labels = address_labels.select(F.col("address").alias("_addr"),
                                   F.col("is_contract").alias("_is_contract"),
                                   F.col("flow_source").alias("_flow_source"))
    labels = broadcast_if_small(labels)
    return swaps.join(labels, F.col(key) == F.col("_addr"), "left").drop("_addr")


def project_facts(enriched: DataFrame) -> DataFrame:
    """The fifteen fact columns with their defaults: a missing price is 0, a
    missing flag false, a missing flow source 'Other'; gas stays NULL."""
    zero = F.lit(0).cast("decimal(20,8)")
    return enriched.select(
        "block_time", "tx_hash", "log_index", "pool_address", "token0", "token1",
        "amount0", "amount1",
        F.coalesce(F.col("_price0"), zero).alias("price0_usd"),
        F.coalesce(F.col("_price1"), zero).alias("price1_usd"),
        F.col("sender").alias("trader"),
        F.coalesce(F.col("_is_contract"), F.lit(False)).alias("is_contract"),
        F.coalesce(F.col("_flow_source"), F.lit("Other")).alias("flow_source"),
        F.col("hop_index").cast("int").alias("hop_index"),
        F.col("gas_used").cast("long").alias("gas_used"),
    )


def target_swaps(raw_swaps: DataFrame, pool_ids: Iterable[str] = TARGET_POOLS) -> DataFrame:
    """Distinct target-pool swaps (first-arrived copy) with hop numbers."""
    swaps = filter_pools(raw_swaps.select(*SWAP_COLUMNS), pool_ids)
    return with_hop_index(first_copies(swaps))


def swap_facts(raw_swaps: DataFrame, tx_gas: DataFrame, token_prices: DataFrame,
               address_labels: DataFrame, pool_ids: Iterable[str] = TARGET_POOLS,
               gas: bool = True, labels: bool = True) -> DataFrame:
    """Enriched fact rows (ids as bytes), one per distinct target-pool swap.

    A report that uses no gas or no labels turns that join off; the columns then
    hold what a missing row gives.
    """
    swaps = target_swaps(raw_swaps, pool_ids)
    swaps = with_gas(swaps, tx_gas) if gas else swaps.withColumn(
        "gas_used", F.lit(None).cast("long"))
    swaps = with_daily_prices(swaps, token_prices)
    swaps = with_labels(swaps, address_labels) if labels else swaps.withColumns(
        {"_is_contract": F.lit(None).cast("boolean"), "_flow_source": F.lit(None).cast("string")})
    return project_facts(swaps)
