"""Reports over the fact table.

Every report is a DataFrame aggregation: hash aggregates with partial
(map-side) aggregation, so a hot trader or pool is combined before the
shuffle; distinct counts go through Spark's two-level distinct aggregation,
which partitions on (group, value) first. Ids stay bytes here and are shown
as hex by the caller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swaplake.functions.hex import from_hex
from swaplake.functions.sums import exact_sum
from swaplake.functions.time import block_date, ts_literal
from swaplake.operators.enrich import with_labels
from swaplake.operators.sizing import broadcast_if_small
from swaplake.operators.volume import with_usd_volume


def pct(count: Column, total: Column) -> Column:
    """100 * count / total rounded half up to 2 decimals; NULL for total 0."""
    exact = count.cast("decimal(20,0)") * F.lit(100) / total.cast("decimal(20,0)")
    return F.when(total > 0, F.round(exact, 2).cast("double"))


def enrichment_rates(facts: DataFrame) -> DataFrame:
    agg = facts.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("price0_usd") > 0).alias("with_price0"),
        F.count_if(F.col("price1_usd") > 0).alias("with_price1"),
        F.count_if(F.col("gas_used") > 0).alias("with_gas"),
    )
    return agg.select(
        "total", "with_price0", pct(F.col("with_price0"), F.col("total")).alias("pct_price0"),
        "with_price1", pct(F.col("with_price1"), F.col("total")).alias("pct_price1"),
        "with_gas", pct(F.col("with_gas"), F.col("total")).alias("pct_gas"))


def flow_source_breakdown(facts: DataFrame) -> DataFrame:
    return (facts.groupBy("flow_source")
            .agg(F.count(F.lit(1)).alias("swaps"),
                 F.count_if(F.col("is_contract")).alias("contract_swaps"))
            .orderBy(F.desc("swaps"), F.asc("flow_source")))


def multi_hop_txs(facts: DataFrame) -> DataFrame:
    return (facts.groupBy("tx_hash").agg(F.count(F.lit(1)).alias("swaps"))
            .where(F.col("swaps") > 1))


def top_multi_hop_txs(facts: DataFrame, n: int = 5) -> DataFrame:
    return multi_hop_txs(facts).orderBy(F.desc("swaps"), F.asc("tx_hash")).limit(n)


def gas_summary(facts: DataFrame) -> DataFrame:
    return (facts.groupBy("flow_source", "hop_index")
            .agg(F.count(F.lit(1)).alias("facts"),
                 F.count("gas_used").alias("with_gas"),
                 F.min("gas_used").alias("min_gas"),
                 F.avg("gas_used").alias("avg_gas"),
                 F.max("gas_used").alias("max_gas")))


def trader_totals(swaps: DataFrame, address_labels: DataFrame) -> DataFrame:
    """Totals per trader with its flow source.

    Swaps are summed per sender before labels are joined, so a busy router
    brings one row to the join, not all of its swaps.
    """
    totals = swaps.groupBy("sender").agg(
        exact_sum("amount0").alias("sum_amount0"), exact_sum("amount1").alias("sum_amount1"),
        F.count(F.lit(1)).alias("swaps"))
    return with_labels(totals, address_labels).select(
        F.col("sender").alias("trader"),
        F.coalesce("_flow_source", F.lit("Other")).alias("flow_source"),
        "sum_amount0", "sum_amount1", "swaps")


def top_traders(swaps: DataFrame, address_labels: DataFrame, n: int = 10) -> DataFrame:
    return (trader_totals(swaps, address_labels)
            .orderBy(F.desc("sum_amount0"), F.asc("trader"), F.asc("flow_source"))
            .limit(n))


def _volume_aggs(with_contract: bool = False) -> list[Column]:
    aggs = [F.count(F.lit(1)).alias("swaps")]
    if with_contract:
        aggs.append(F.count_if(F.col("is_contract")).alias("contract_swaps"))
    aggs += [F.count_if(F.col("usd").isNull()).alias("unpriced_swaps"),
             F.coalesce(F.sum("usd"), F.lit(0.0)).alias("volume_usd")]
    return aggs


def daily_pool_volume(facts: DataFrame, tokens: DataFrame, since=None) -> DataFrame:
    """Facts and USD volume per pool and UTC day since a date."""
    if since is not None:
        facts = facts.where(F.col("block_time") >= ts_literal(since))
    f = with_usd_volume(facts, tokens).withColumn("block_date", block_date())
    return f.groupBy("pool_address", "block_date").agg(*_volume_aggs())


def pool_day_flow_volume(facts: DataFrame, tokens: DataFrame) -> DataFrame:
    f = with_usd_volume(facts, tokens).withColumn("block_date", block_date())
    return f.groupBy("pool_address", "block_date", "flow_source").agg(*_volume_aggs(True))


def pool_totals(facts: DataFrame, tokens: DataFrame) -> DataFrame:
    f = with_usd_volume(facts, tokens)
    return (f.groupBy("pool_address")
            .agg(F.count(F.lit(1)).alias("total_swap_count"),
                 F.count_if(F.col("usd").isNull()).alias("unpriced_swaps"),
                 F.coalesce(F.sum("usd"), F.lit(0.0)).alias("total_volume_usd")))


def tx_gas_by_day(facts: DataFrame) -> DataFrame:
    """Gas per day counting each transaction once (gas repeats on hops)."""
    per_tx = (facts.withColumn("block_date", block_date())
              .groupBy("block_date", "tx_hash")
              .agg(F.max("gas_used").alias("gas"), F.count(F.lit(1)).alias("facts")))
    out = per_tx.groupBy("block_date").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count("gas").alias("with_gas"),
        F.sum("gas").alias("total_gas"),
        F.sum("facts").alias("facts"))
    return out.select(
        "block_date", "transactions", "with_gas", "total_gas",
        F.when(F.col("with_gas") > 0, F.col("total_gas") / F.col("with_gas")).alias("avg_gas"),
        "facts")


def trader_activity(facts: DataFrame, tokens: DataFrame) -> DataFrame:
    f = with_usd_volume(facts, tokens).withColumn("block_date", block_date())
    return (f.groupBy("trader")
            .agg(F.min("block_time").alias("first_seen"),
                 F.max("block_time").alias("last_seen"),
                 F.count_distinct("block_date").alias("active_days"),
                 F.count(F.lit(1)).alias("swaps"),
                 F.count_distinct("tx_hash").alias("transactions"),
                 F.count_distinct("pool_address").alias("pools"),
                 F.coalesce(F.sum("usd"), F.lit(0.0)).alias("volume_usd")))


def contract_share_daily(facts: DataFrame) -> DataFrame:
    out = (facts.withColumn("block_date", block_date())
           .groupBy("block_date")
           .agg(F.count(F.lit(1)).alias("facts"),
                F.count_if(F.col("is_contract")).alias("contract_facts"),
                F.count_distinct("trader").alias("traders")))
    return out.select("block_date", "facts", "contract_facts",
                      (F.col("contract_facts") / F.col("facts")).alias("contract_share"),
                      "traders")


def unpriced_swaps(facts: DataFrame, token_prices: DataFrame) -> DataFrame:
    """Per token and day, facts that got no USD price for that token."""
    gaps = F.array_distinct(F.filter(
        F.array(F.when(F.col("price0_usd") == 0, F.col("token0")),
                F.when(F.col("price1_usd") == 0, F.col("token1"))),
        lambda x: x.isNotNull()))
    per = (facts.select(block_date().alias("block_date"), F.explode(gaps).alias("token_address"))
           .groupBy("token_address", "block_date").agg(F.count(F.lit(1)).alias("swaps")))
    priced = broadcast_if_small(token_prices.select(F.col("token_address").alias("_t")).distinct()
                                .withColumn("_has", F.lit(True)))
    return (per.join(priced, F.col("token_address") == F.col("_t"), "left")
            .select("token_address", "block_date", "swaps",
                    F.coalesce(F.col("_has"), F.lit(False)).alias("has_price_row")))


def swap_size_buckets(facts: DataFrame, tokens: DataFrame) -> DataFrame:
    f = with_usd_volume(facts, tokens)
    bucket = (F.when(F.col("usd").isNull(), F.lit(-1))
              .when(F.col("usd") < 1, F.lit(0))
              .otherwise(F.least(F.floor(F.log10(F.col("usd"))), F.lit(6)))).cast("int")
    return (f.withColumn("bucket", bucket).groupBy("pool_address", "bucket")
            .agg(F.count(F.lit(1)).alias("swaps"),
                 F.coalesce(F.sum("usd"), F.lit(0.0)).alias("volume_usd")))


def gas_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of per-transaction gas per flow
    source (rank error about 1/accuracy); ``n`` is exact."""
    per_tx = (facts.where(F.col("gas_used").isNotNull())
              .select("flow_source", "tx_hash", "gas_used").distinct())
    q = F.percentile_approx("gas_used", [0.5, 0.9], accuracy)
    out = per_tx.groupBy("flow_source").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("flow_source", "n", F.col("_q")[0].cast("long").alias("p50_gas"),
                      F.col("_q")[1].cast("long").alias("p90_gas"))


def latest_facts(facts: DataFrame, n: int = 100) -> DataFrame:
    """The newest ``n`` facts in export order."""
    return facts.orderBy(F.desc("block_time"), F.asc("tx_hash"), F.asc("log_index")).limit(n)


def rows_since(facts: DataFrame, since) -> DataFrame:
    """Pool, amounts and prices of facts at or after a date's midnight."""
    return (facts.where(F.col("block_time") >= ts_literal(since))
            .select("pool_address", "amount0", "amount1", "price0_usd", "price1_usd"))


def gas_rows(facts: DataFrame) -> DataFrame:
    return facts.select("gas_used", "hop_index", "flow_source")


def tx_hops(facts: DataFrame, tx_hex: str | None = None) -> DataFrame:
    """Log index and hop number of one transaction's facts in log order. With
    no hash, the transaction with most facts (smallest hash on ties)."""
    if tx_hex is None:
        busiest = (facts.groupBy("tx_hash").agg(F.count(F.lit(1)).alias("_n"))
                   .orderBy(F.desc("_n"), F.asc("tx_hash")).limit(1).select("tx_hash"))
        chosen = facts.join(busiest, "tx_hash", "left_semi")
    else:
        wanted = from_hex(F.lit(tx_hex), 32)
        chosen = facts.where(F.col("tx_hash") == wanted)
    return chosen.select("log_index", "hop_index").orderBy("log_index")


def hop_mismatches(facts: DataFrame) -> DataFrame:
    """One row: transactions with several facts and facts whose stored hop
    differs from their rank by log index within the transaction."""
    w = Window.partitionBy("tx_hash").orderBy("log_index")
    ranked = facts.select("tx_hash", "hop_index", F.row_number().over(w).alias("_rank"),
                          F.count(F.lit(1)).over(Window.partitionBy("tx_hash")).alias("_n"))
    return ranked.agg(
        F.count_distinct(F.when(F.col("_n") > 1, F.col("tx_hash"))).alias("multi_hop_txs"),
        F.count_if(F.col("hop_index").isNull() | (F.col("hop_index") != F.col("_rank")))
        .alias("mismatches"))


def trader_retention(swaps: DataFrame) -> DataFrame:
    """Weekly cohorts of traders by their first swap, and how many swap again later.

    Swaps are first reduced to one row per trader and week, so a busy router counts
    for no more than its weeks.
    """
    weeks = swaps.select("sender", F.date_trunc("week", "block_time").cast("date").alias("week"))
    weeks = weeks.distinct().withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("sender")))
    active = weeks.groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias(
        "weeks_later")).agg(F.count(F.lit(1)).alias("active"))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("active"))).over(
        Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_size", size).select(
        "cohort_week", "weeks_later", "cohort_size", "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"))


def flow_markouts(facts: DataFrame, seconds: int = 300) -> DataFrame:
    """How a pool's rate moves in the ``seconds`` after a swap, per pool and flow source.

    The later rate is looked up by hours, so a pool with most of the swaps is spread
    over many tasks: it is the next rate of the hour in which the swap's time is up,
    or else the first rate of the next hour that has any.
    """
    size0 = F.abs("amount0").cast("double")
    swaps = facts.where("amount0 <> 0 AND amount1 <> 0").select(
        "pool_address", "flow_source", "block_time", "tx_hash", "log_index", size0.alias("size0"),
        (F.abs("amount1").cast("double") / size0).alias("rate"),
        F.when(F.col("amount0") < 0, -1.0).otherwise(1.0).alias("side"))
    rates = swaps.groupBy("pool_address", F.col("block_time").alias("at")).agg(
        F.min_by("rate", F.struct("tx_hash", "log_index")).alias("later"))
    due = swaps.select("pool_address", (F.col("block_time") + F.expr(f"INTERVAL {int(seconds)} SECOND"))
                       .alias("at"), "flow_source", "size0", "rate", "side")
    line = due.unionByName(rates, allowMissingColumns=True).withColumn("hour", F.date_trunc("hour", "at"))
    # backwards in time, the last rate seen is the next one
    back = Window.partitionBy("pool_address", "hour").orderBy(F.desc("at")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    hours = line.groupBy("pool_address", "hour").agg(
        F.min_by("later", F.when(F.col("later").isNotNull(), F.col("at"))).alias("first"))
    after = Window.partitionBy("pool_address").orderBy(F.desc("hour")).rowsBetween(
        Window.unboundedPreceding, -1)
    hours = hours.select("pool_address", "hour", F.last("first", True).over(after).alias("next"))
    marked = line.withColumn("later", F.last("later", True).over(back)).where("rate IS NOT NULL").join(
        hours, ["pool_address", "hour"])
    move = (F.coalesce("later", "next") / F.col("rate") - 1) * F.col("side")
    return marked.withColumn("move", move).groupBy("pool_address", "flow_source").agg(
        F.count(F.lit(1)).alias("swaps"), F.count("move").alias("marked"),
        F.avg("move").alias("mean_markout"),
        (F.sum(F.col("move") * F.col("size0"))
         / F.sum(F.when(F.col("move").isNotNull(), F.col("size0")))).alias("weighted_markout"))
