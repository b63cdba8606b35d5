"""Structured Streaming jobs over landed files.

Each job reads its input with ``readStream`` (Parquet files, explicit
schema), applies the same row-wise selection and decoding as the batch code,
and stores results with ``foreachBatch`` into versioned tables using
insert-if-absent. The stream's checkpoint records which files each
micro-batch held; a batch that is replayed after a stop inserts nothing it
already stored, so the stored tables are exactly-once per key whatever the
batch cuts, stops and replays. No watermark is used: late rows are accepted
at any age, as the batch jobs accept them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from swaplake.constants import TARGET_POOLS
from swaplake.operators import logs
from swaplake.operators.enrich import filter_pools
from swaplake.operators.enrich import swap_facts as enrich_facts
from swaplake.plans.refresh import fact_store, insert_facts
from swaplake.plans.store import VersionedTable
from swaplake.schemas import RAW_SWAPS, SWAP_LOGS

DECODED_SWAPS = T.StructType([
    T.StructField("block_time", T.TimestampNTZType()), T.StructField("block_number", T.LongType()),
    T.StructField("tx_hash", T.BinaryType()), T.StructField("log_index", T.IntegerType()),
    T.StructField("pool_address", T.BinaryType()), T.StructField("token0", T.BinaryType()),
    T.StructField("token1", T.BinaryType()), T.StructField("amount0", T.DecimalType(38, 0)),
    T.StructField("amount1", T.DecimalType(38, 0)), T.StructField("sender", T.BinaryType()),
    T.StructField("origin", T.BinaryType()),
])

LOG_REJECTS = T.StructType([
    T.StructField("block_time", T.TimestampNTZType()), T.StructField("block_number", T.LongType()),
    T.StructField("tx_hash", T.BinaryType()), T.StructField("log_index", T.IntegerType()),
    T.StructField("reject_reason", T.StringType()), T.StructField("log_digest", T.StringType()),
])

POOL_DAY_KEYS = T.StructType([
    T.StructField("pool_address", T.BinaryType()), T.StructField("block_date", T.DateType()),
    T.StructField("tx_hash", T.BinaryType()), T.StructField("log_index", T.IntegerType()),
    T.StructField("sender", T.BinaryType()), T.StructField("block_time", T.TimestampNTZType()),
])


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# -- chain logs -> landed swaps -------------------------------------------------

def swap_log_stores(spark: SparkSession, root: str) -> tuple[VersionedTable, VersionedTable]:
    swaps = VersionedTable(spark, f"{root}/swaps", DECODED_SWAPS, partition_column="block_date",
                           cluster_by=["tx_hash", "log_index"])
    rejects = VersionedTable(spark, f"{root}/rejects", LOG_REJECTS)
    return swaps, rejects


def stream_swaps(spark: SparkSession, log_path: str, pools: DataFrame, root: str,
                 checkpoint: str, max_files_per_trigger: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Decode Swap logs as they land and store each swap key once; rejected
    logs are stored once each (keyed by their content digest)."""
    swaps_store, rejects_store = swap_log_stores(spark, root)
    stream = read_stream(spark, log_path, SWAP_LOGS, max_files_per_trigger)
    selected = logs.select_logs(stream, topic_id=logs.SWAP_TOPIC)

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = logs.decode_swaps(batch)
        good = logs.decoded_swap_rows(decoded, pools)
        swaps_store.insert_if_absent(good, logs.LOG_KEY, note=str(batch_id))
        digest = F.sha2(F.concat(F.col("tx_hash"), F.col("log_index").cast("string").cast("binary"),
                                 F.coalesce(F.col("data"), F.lit(b"")),
                                 F.coalesce(F.concat_ws("", F.transform(
                                     "topics", lambda t: F.hex(t))), F.lit("")).cast("binary")), 256)
        rejects = logs.swap_log_rejects(decoded).withColumn("log_digest", digest).select(
            *LOG_REJECTS.fieldNames())
        rejects_store.insert_if_absent(rejects, ["log_digest"], note=str(batch_id))

    return _run(selected, handle, checkpoint, available_now)


# -- landed swaps -> facts -----------------------------------------------------

def stream_facts(spark: SparkSession, raw_path: str, tx_gas: DataFrame, token_prices: DataFrame,
                 address_labels: DataFrame, root: str, checkpoint: str,
                 pool_ids: Iterable[str] = TARGET_POOLS, max_files_per_trigger: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Store each micro-batch's target-pool swaps as landed rows, then
    enrich the whole stored transactions it touched and insert new facts.
    A swap's hop is its rank among its transaction's swaps stored by the end
    of its batch; stored facts are never renumbered."""
    pool_ids = list(pool_ids)
    landed = VersionedTable(spark, f"{root}/landed", RAW_SWAPS, partition_column="block_date",
                           cluster_by=["tx_hash", "log_index"])
    facts = fact_store(spark, f"{root}/facts")
    stream = filter_pools(read_stream(spark, raw_path, RAW_SWAPS, max_files_per_trigger), pool_ids)

    def handle(batch: DataFrame, batch_id: int) -> None:
        landed.insert_if_absent(batch, ["tx_hash", "log_index"], order=["created_at"],
                                note=str(batch_id))
        txs = batch.select("tx_hash").distinct()
        stored = landed.read(keep_partition=True)
        date = F.col("block_date").cast("string")
        # A transaction's copies can carry other dates than this batch: a scan
        # of two columns finds them, and whole rows are read from those dates only.
        dates = [r["d"] for r in stored.join(txs, "tx_hash", "left_semi")
                 .select(date.alias("d")).distinct().collect()]
        touched = stored.where(date.isin(dates)).drop("block_date").join(txs, "tx_hash", "left_semi")
        enriched = enrich_facts(touched, tx_gas, token_prices, address_labels, pool_ids)
        insert_facts(facts, enriched, dates=dates, note=str(batch_id))

    return _run(stream, handle, checkpoint, available_now)


# -- landed swaps -> running pool/day counts ----------------------------------

def pool_day_counts_of(keys: DataFrame) -> DataFrame:
    return (keys.groupBy("pool_address", "block_date")
            .agg(F.count_distinct(F.struct("tx_hash", "log_index")).alias("swaps"), F.count_distinct("sender").alias("traders"),
                 F.min("block_time").alias("first_time"), F.max("block_time").alias("last_time")))


def stream_pool_day_counts(spark: SparkSession, raw_path: str, root: str, checkpoint: str,
                           pool_ids: Iterable[str] = TARGET_POOLS,
                           max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Running swap and trader counts per target pool and block date. Each
    batch inserts its new deliveries, then recomputes the counts of the dates
    it touched and swaps those dates into the counts table. A swap delivered
    under two dates counts on both, so the counts don't depend on how the
    stream is cut into batches."""
    pool_ids = list(pool_ids)
    keys = VersionedTable(spark, f"{root}/keys", POOL_DAY_KEYS, partition_column="block_date",
                         cluster_by=["tx_hash", "log_index"])
    counts = pool_day_count_store(spark, root)
    stream = filter_pools(read_stream(spark, raw_path, RAW_SWAPS, max_files_per_trigger), pool_ids)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select("pool_address", F.to_date("block_time").alias("block_date"),
                             "tx_hash", "log_index", "sender", "block_time")
        rows = fresh.select(F.col("block_date").cast("string").alias("d")).distinct().collect()
        if not rows:
            return
        dates = [r["d"] for r in rows]
        keys.insert_if_absent(fresh, fresh.columns, dates=dates, note=str(batch_id))
        touched = keys.read().where(F.col("block_date").cast("string").isin(dates))
        counts.replace_dates(pool_day_counts_of(touched), dates, note=str(batch_id))

    return _run(stream, handle, checkpoint, available_now)


POOL_DAY_COUNTS = T.StructType([
    T.StructField("pool_address", T.BinaryType()), T.StructField("block_date", T.DateType()),
    T.StructField("swaps", T.LongType()), T.StructField("traders", T.LongType()),
    T.StructField("first_time", T.TimestampNTZType()), T.StructField("last_time", T.TimestampNTZType()),
])


def pool_day_count_store(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, f"{root}/counts", POOL_DAY_COUNTS, partition_column="block_date",
                         cluster_by=["pool_address"])
