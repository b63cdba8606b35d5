"""Reports on what traders got: rates against the other pool, and realized gains.

Both follow swaps in time. Running values are worked out within each hour and carried
over from hour to hour, so a busy pool or trader is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swaplake.constants import TARGET_POOLS
from swaplake.functions.hex import hex_bytes
from swaplake.functions.time import block_date
from swaplake.operators.volume import with_usd_volume


def compare_pool_rates(facts: DataFrame, pools: Sequence[str] = TARGET_POOLS) -> DataFrame:
    """Traders' relative gain over the rate that the other of two pools last gave, by pool and day."""
    one, two = (F.lit(hex_bytes(p)) for p in pools)
    size0 = F.abs("amount0").cast("double")
    swaps = facts.where("amount0 <> 0 AND amount1 <> 0").where(F.col("pool_address").isin(one, two)).select(
        "pool_address", "block_time", "tx_hash", "log_index", size0.alias("size0"),
        (F.abs("amount1").cast("double") / size0).alias("rate"), (F.col("amount0") > 0).alias("received0"))
    rivals = swaps.groupBy(F.when(F.col("pool_address") == one, two).otherwise(one).alias("pool_address"),
                           "block_time").agg(F.max_by("rate", F.struct("tx_hash", "log_index")).alias("rival"))
    line = swaps.drop("tx_hash", "log_index").unionByName(rivals, allowMissingColumns=True).withColumn(
        "hour", F.date_trunc("hour", "block_time"))
    # at equal times swaps come first, so they see earlier rates only
    so_far = Window.partitionBy("pool_address", "hour").orderBy(
        "block_time", F.col("rival").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hours = line.groupBy("pool_address", "hour").agg(
        F.max_by("rival", F.when(F.col("rival").isNotNull(), F.col("block_time"))).alias("last"))
    before = Window.partitionBy("pool_address").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("pool_address", "hour", F.last("last", True).over(before).alias("earlier"))
    met = line.withColumn("rival", F.last("rival", True).over(so_far)).where("rate IS NOT NULL").join(
        hours, ["pool_address", "hour"]).withColumn("rival", F.coalesce("rival", "earlier"))
    gain = F.when(F.col("received0"), F.col("rival") / F.col("rate")).otherwise(F.col("rate") / F.col("rival")) - 1
    return met.withColumn("gain", gain).groupBy("pool_address", block_date().alias("block_date")).agg(
        F.count(F.lit(1)).alias("swaps"), F.count("gain").alias("compared"), F.avg("gain").alias("mean_gain"),
        (F.sum(F.col("gain") * F.col("size0"))
         / F.sum(F.when(F.col("gain").isNotNull(), F.col("size0")))).alias("weighted_gain"))


def trader_gains(facts: DataFrame, tokens: DataFrame) -> DataFrame:
    """What each trader's sales of a token brought and had cost, first bought, first sold.

    Sales and purchases need not be matched one by one. Units stay uncovered as far as
    the sales so far exceed the purchases so far by more than ever before. All other
    sold units are covered, and they are the first ones bought.
    """
    swaps = with_usd_volume(facts, tokens).where(
        "usd IS NOT NULL AND token0 <> token1 AND sign(amount0) * sign(amount1) < 0")
    sides = F.array(*[F.struct(F.col(f"token{i}").alias("token"), F.col(f"amount{i}").alias("amount"))
                      for i in (0, 1)])
    zero = F.lit(0).cast("decimal(38,0)")
    moves = swaps.select("trader", "block_time", "tx_hash", "log_index", "usd", F.explode(sides).alias("side")).select(
        "trader", "side.token", F.date_trunc("hour", "block_time").alias("hour"), "block_time", "tx_hash",
        "log_index", "usd", F.greatest("side.amount", zero).alias("bought"),
        F.greatest(-F.col("side.amount"), zero).alias("sold"))
    order = Window.partitionBy("trader", "token", "hour").orderBy("block_time", "tx_hash", "log_index")
    to_here = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    to_last = order.rowsBetween(Window.unboundedPreceding, -1)
    moves = moves.withColumn("over", F.try_sum(F.col("sold") - F.col("bought")).over(to_here))

    hours = moves.groupBy("trader", "token", "hour").agg(
        F.try_sum("bought").alias("b"), F.try_sum("sold").alias("s"), F.max("over").alias("top"))
    whole = Window.partitionBy("trader", "token")
    earlier = whole.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(
        "*", F.coalesce(F.try_sum("b").over(earlier), zero).alias("bought_before"),
        F.coalesce(F.try_sum(F.col("s") - F.col("b")).over(earlier), zero).alias("over_before"))
    hours = hours.withColumn("top", F.try_add("over_before", "top"))
    hours = hours.select(
        "trader", "token", "hour", "bought_before", "over_before",
        F.greatest(F.max("top").over(earlier), zero).alias("top_before"),
        F.greatest(F.max("top").over(whole), zero).alias("uncovered"), F.try_sum("s").over(whole).alias("all_sold"))

    rows = moves.join(hours, ["trader", "token", "hour"]).withColumn("over", F.try_add("over_before", "over"))
    open_now = F.greatest("top_before", F.max("over").over(to_here))
    open_then = F.greatest("top_before", F.max("over").over(to_last))
    start = F.try_add("bought_before", F.coalesce(F.try_sum("bought").over(to_last), zero))
    rows = rows.select(
        "trader", "token", "usd", "bought", "sold", "uncovered",
        (F.col("sold") - (open_now - open_then)).alias("covered"),
        F.least("bought", F.greatest(F.col("all_sold") - F.col("uncovered") - start, zero)).alias("used"))
    share = lambda part, of: F.coalesce(F.sum(F.when(F.col(of) > 0, F.col("usd") * F.col(part).cast("double")
                                                     / F.col(of).cast("double"))), F.lit(0.0))
    return rows.groupBy("trader", "token").agg(
        F.try_sum("bought").alias("bought"), F.try_sum("sold").alias("sold"), F.max("uncovered").alias("uncovered"),
        share("covered", "sold").alias("proceeds_usd"), share("used", "bought").alias("cost_usd"))
