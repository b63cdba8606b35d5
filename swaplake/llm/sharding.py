"""Stable shards by jump consistent hashing.

A key jumps upward through the shard numbers; the last number it lands on below
the shard count is its shard. The jumps depend on the key alone, so no ring
table is kept, and a new last shard only takes rows into itself: one row in n.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from swaplake.llm.staging import staged

#: The published generator of the jumps: key -> key * MULTIPLIER + 1 modulo 2**64.
MULTIPLIER = 2862933555777941757
_WRAP = f"CAST({2**64} AS DECIMAL(20,0))"


def jump_shards(key: Column, shards: int) -> Column:
    """struct(shard, grown): the shard of ``key`` among ``shards`` and one more.

    ``key`` is a long, taken as unsigned 64 bits; a null key counts as 0. The
    landing points rise by one at least, so ``shards + 1`` steps always suffice.
    """
    if shards < 1:
        raise ValueError("there must be one shard at least")
    key = F.coalesce(key, F.lit(0)).cast("decimal(20,0)")
    start = F.struct(
        F.when(key < 0, key + F.expr(_WRAP)).otherwise(key).cast("decimal(20,0)").alias("key"),
        F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("grown"),
        F.lit(0).cast("long").alias("next"))

    def step(at: Column, _: Column) -> Column:
        key = ((at["key"] * F.lit(MULTIPLIER).cast("decimal(19,0)") + F.lit(1)) % F.expr(_WRAP)
               ).cast("decimal(20,0)")
        draw = F.floor(key / F.lit(2**33).cast("decimal(11,0)")).cast("double") + 1
        jump = F.floor((at["next"] + 1).cast("double") * (F.lit(float(2**31)) / draw))
        jumped = F.struct(
            key.alias("key"),
            F.when(at["next"] < shards, at["next"]).otherwise(at["shard"]).alias("shard"),
            at["next"].alias("grown"), jump.cast("long").alias("next"))
        return F.when(at["next"] <= shards, jumped).otherwise(at)

    return F.aggregate(F.sequence(F.lit(0), F.lit(shards)), start, step,
                       lambda at: F.struct(at["shard"].cast("int").alias("shard"),
                                           at["grown"].cast("int").alias("grown")))


def shard_rows(rows: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard``, ``slot`` and ``grown_shard`` to ``rows``.

    ``slot`` numbers the rows of a shard from 0 without gaps, in the order of
    ``key``. Rows are sorted over all tasks together and each task's first slot
    comes from counts, so a shard may be larger than a task. ``grown_shard`` is
    the shard if there were one more. A key that is no whole number is hashed
    first. Null keys share one shard, repeated keys get slots of their own, an
    empty table stays empty, and columns of the added names are replaced.
    """
    value = rows[key]
    if not isinstance(rows.schema[key].dataType, T.IntegralType):
        value = F.when(value.isNotNull(), F.xxhash64(value))
    rows = rows.withColumn("_at", jump_shards(value.cast("long"), shards)).drop(
        *({"shard", "slot", "grown_shard"} - {key}))
    rows = rows.select("*", F.col("_at.shard").alias("shard"),
                       F.col("_at.grown").alias("grown_shard")).drop("_at")
    order = ["shard", key]
    placed = staged(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("_row", F.monotonically_increasing_id()), "shards")
    runs = placed.groupBy(F.shiftright("_row", 33).alias("_task"), "shard").agg(
        F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_task").rowsBetween(
        Window.unboundedPreceding, -1)
    bases = runs.select(F.col("shard").alias("_shard"), "_task", "_first", F.coalesce(
        F.sum("_rows").over(before), F.lit(0)).alias("_base"))
    return placed.join(
        F.broadcast(bases),  # a row for each task and shard border, not for each row
        (F.shiftright("_row", 33) == bases["_task"]) & (placed["shard"] == bases["_shard"])
    ).withColumn("slot", F.col("_row") - F.col("_first") + F.col("_base")).drop(
        "_row", "_shard", "_task", "_first", "_base")
