"""Streams over landed files, cut into many micro-batches and restarted from
their checkpoint, store what the batch jobs compute."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import assert_same_rows
from swaplake.plans import jobs, refresh
from swaplake.sources.tables import Tables
from swaplake.streaming import streams


def split_in_arrival_order(src: str, dst: str, parts: int) -> list[str]:
    """Write the table's rows, in file (arrival) order, as numbered files."""
    table = pq.read_table(src)
    os.makedirs(dst, exist_ok=True)
    size = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = f"{dst}/part-{i:04d}.parquet"
        pq.write_table(table.slice(i * size, size), name)
        names.append(name)
    return names


def stage(names: list[str], landing: str, upto: int) -> None:
    """Move the first ``upto`` files into the landing folder (as they arrive)."""
    os.makedirs(landing, exist_ok=True)
    for name in names[:upto]:
        target = f"{landing}/{os.path.basename(name)}"
        if not os.path.exists(target):
            os.link(name, target)


def test_stream_facts_across_restart(spark, scratch):
    folder = data_dir("sf0.01")
    t = Tables(spark, folder)
    names = split_in_arrival_order(f"{folder}/raw_swaps.parquet", f"{scratch}/parts", 12)
    landing, root, ckpt = f"{scratch}/landing", f"{scratch}/tables", f"{scratch}/ckpt"
    for upto in (5, 12):  # a stop after five files, then a restart that sees the rest
        stage(names, landing, upto)
        q = streams.stream_facts(spark, landing, t.tx_gas, t.token_prices, t.address_labels,
                                 root, ckpt, max_files_per_trigger=2)
        q.awaitTermination()
    stored = jobs.hexed(refresh.fact_store(spark, f"{root}/facts").read())
    batch = jobs.hexed(jobs.facts_of(t))
    cols = [c for c in batch.columns if c != "hop_index"]
    assert_same_rows(stored.select(cols).collect(), batch.select(cols).collect(), "stream facts")
    # Hops equal the batch hops for transactions whose swaps arrived in log order.
    raw = pq.read_table(f"{folder}/raw_swaps.parquet").to_pandas()
    raw["pos"] = range(len(raw))
    first = raw.groupby(["tx_hash", "log_index"], as_index=False)["pos"].min()
    in_order = first.sort_values("pos").groupby("tx_hash")["log_index"].apply(
        lambda s: list(s) == sorted(s))
    ordered = {bytes(k).hex() for k, v in in_order.items() if v}
    s = {(r.tx_hash, r.log_index): r.hop_index for r in stored.collect()}
    b = {(r.tx_hash, r.log_index): r.hop_index for r in batch.collect()}
    assert all(s[k] == b[k] for k in b if k[0] in ordered)
    assert all(1 <= h for h in s.values())


def test_stream_swaps_equals_batch_decode(spark, scratch):
    folder = data_dir("sf0.01")
    t = Tables(spark, folder)
    names = split_in_arrival_order(f"{folder}/swap_logs.parquet", f"{scratch}/parts", 6)
    landing, root, ckpt = f"{scratch}/landing", f"{scratch}/tables", f"{scratch}/ckpt"
    for upto in (2, 6):
        stage(names, landing, upto)
        streams.stream_swaps(spark, landing, t.pools, root, ckpt,
                             max_files_per_trigger=1).awaitTermination()
    swaps, rejects = streams.swap_log_stores(spark, root)
    expected = jobs.decode_swap_logs(spark, folder)
    assert_same_rows(jobs.hexed(swaps.read()).collect(), expected.collect(), "stream swaps")
    assert rejects.read().count() == rejects.read().select("log_digest").distinct().count()


def test_stream_pool_day_counts_equals_batch(spark, scratch):
    folder = data_dir("sf0.01")
    names = split_in_arrival_order(f"{folder}/raw_swaps.parquet", f"{scratch}/parts", 8)
    landing, root, ckpt = f"{scratch}/landing", f"{scratch}/tables", f"{scratch}/ckpt"
    for upto in (3, 8):
        stage(names, landing, upto)
        streams.stream_pool_day_counts(spark, landing, root, ckpt,
                                       max_files_per_trigger=2).awaitTermination()
    got = jobs.hexed(streams.pool_day_count_store(spark, root).read())
    raw = Tables(spark, folder).raw_swaps
    keys = (jobs.landed.filter_pools(raw, jobs.TARGET_POOLS)
            .withColumn("block_date", F.to_date("block_time"))
            .dropDuplicates(["tx_hash", "log_index"]))
    want = jobs.hexed(streams.pool_day_counts_of(keys))
    assert_same_rows(got.select(want.columns).collect(), want.collect(), "stream counts")


def test_copies_with_other_dates_in_two_batches(spark, scratch):
    # Made-up second deliveries: every swap arrives again in a later file, dated a day later.
    first = Tables(spark, data_dir("sf0.001")).raw_swaps.dropDuplicates(["tx_hash", "log_index"])
    again = (first.withColumn("block_time", F.col("block_time") + F.expr("INTERVAL 1 DAY"))
             .withColumn("created_at", F.col("created_at") + F.expr("INTERVAL 1 DAY")))
    t = Tables(spark, data_dir("sf0.001"))
    landing = f"{scratch}/landing"
    keys = jobs.landed.filter_pools(first, jobs.TARGET_POOLS).count()
    for run, copies in enumerate((first, again)):
        copies.coalesce(1).write.mode("append").parquet(landing)
        streams.stream_facts(spark, landing, t.tx_gas, t.token_prices, t.address_labels,
                             f"{scratch}/facts", f"{scratch}/ckpt1").awaitTermination()
        streams.stream_pool_day_counts(spark, landing, f"{scratch}/counts",
                                       f"{scratch}/ckpt2").awaitTermination()
        assert refresh.fact_store(spark, f"{scratch}/facts/facts").read().count() == keys, run
    streams.stream_pool_day_counts(spark, landing, f"{scratch}/once", f"{scratch}/ckpt3").awaitTermination()
    assert_same_rows(streams.pool_day_count_store(spark, f"{scratch}/counts").read().collect(),
                     streams.pool_day_count_store(spark, f"{scratch}/once").read().collect(), "cuts")
