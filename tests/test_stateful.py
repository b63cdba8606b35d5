"""Stored tables: insert-once facts, date rebuilds, the daily replay against a
brute-force day-by-day loop, gas backfill and label upkeep."""

from __future__ import annotations

import datetime as dt

import duckdb
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import data_dir
from helpers import TABLES, assert_same_rows
from swaplake.constants import AS_OF
from swaplake.oracle import oracle_queries
from swaplake.plans import jobs, refresh
from swaplake.plans.store import VersionedTable
from swaplake.sources.tables import Tables


def test_insert_facts_rerun_writes_nothing(spark, scratch):
    t = Tables(spark, data_dir("sf0.001"))
    store = refresh.fact_store(spark, f"{scratch}/facts")
    facts = jobs.facts_of(t)
    first = refresh.insert_facts(store, facts)
    again = refresh.insert_facts(store, jobs.facts_of(t))
    assert first == facts.count() and first > 0
    assert again == 0
    assert store.read().count() == first
    assert store.read().groupBy("tx_hash", "log_index").count().where("count > 1").count() == 0


def test_key_is_stored_once_whatever_its_dates(spark, scratch):
    schema = T.StructType([T.StructField("k", T.LongType()),
                           T.StructField("block_time", T.TimestampNTZType())])
    store = VersionedTable(spark, f"{scratch}/t", schema, partition_column="block_date")
    day = dt.datetime(2026, 6, 1, 23, 59)
    assert store.insert_if_absent(spark.createDataFrame([(1, day), (2, day)], schema), ["k"]) == 2
    later = day + dt.timedelta(days=1)
    assert store.insert_if_absent(spark.createDataFrame([(1, later), (3, later)], schema), ["k"]) == 1
    assert sorted(map(tuple, store.read().collect())) == [(1, day), (2, day), (3, later)]


def test_rebuild_keeps_a_swap_stored_under_another_date(spark, scratch):
    t = Tables(spark, data_dir("sf0.001"))
    store = refresh.fact_store(spark, f"{scratch}/facts")
    refresh.insert_facts(store, jobs.facts_of(t))
    before = store.read().count()
    # Copies of all swaps, dated ten days later than the stored ones.
    moved = t.raw_swaps.withColumn("block_time", F.col("block_time") + F.expr("INTERVAL 10 DAYS"))
    top = store.read().agg(F.max(F.to_date("block_time"))).first()[0]
    dates = refresh.date_range(top + dt.timedelta(days=1), top + dt.timedelta(days=10))
    refresh.rebuild_dates(store, moved, t.tx_gas, t.token_prices, t.address_labels, dates)
    assert store.read().count() == before


def test_second_day_enriches_only_new_transactions(spark, scratch):
    t = Tables(spark, data_dir("sf0.001"))
    args = (t.tx_gas, t.token_prices, t.address_labels)
    first_day = t.raw_swaps.where("crc32(tx_hash) % 4 > 0")
    store = refresh.fact_store(spark, f"{scratch}/facts")
    refresh.insert_facts(store, jobs.enrich_facts(refresh.swaps_to_enrich(store, first_day), *args))
    todo = refresh.swaps_to_enrich(store, t.raw_swaps)
    assert todo.count() > 0 and todo.where("crc32(tx_hash) % 4 > 0").count() == 0
    refresh.insert_facts(store, jobs.enrich_facts(todo, *args))
    assert_same_rows(store.read().collect(), jobs.facts_of(t).collect(), "two days")


def test_many_inserts_leave_few_folders(spark, scratch):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("block_date", T.DateType())])
    store = VersionedTable(spark, f"{scratch}/t", schema, partition_column="block_date")
    kept = {}
    for i in range(30):
        date = dt.date(2026, 6, 1 + i % 5)
        rows = spark.createDataFrame([(i, date)], schema)
        if i % 2:
            store.append(rows, note=str(i))
            kept.setdefault(date, []).append(i)
        else:
            store.replace_dates(rows, [date.isoformat()], note=str(i))
            kept[date] = [i]
        assert len(store._entries()) <= 12
    assert sorted(r["k"] for r in store.read().collect()) == sorted(sum(kept.values(), []))
    assert VersionedTable(spark, f"{scratch}/t", schema, "block_date").note() == "29"


def test_stored_fact_wins_over_later_gas(spark, scratch):
    t = Tables(spark, data_dir("sf0.001"))
    store = refresh.fact_store(spark, f"{scratch}/facts")
    no_gas = t.tx_gas.limit(0)
    refresh.insert_facts(store, jobs.enrich_facts(t.raw_swaps, no_gas, t.token_prices,
                                                  t.address_labels))
    refresh.insert_facts(store, jobs.facts_of(t))
    assert store.read().where(F.col("gas_used").isNotNull()).count() == 0


def test_rebuild_replaces_only_chosen_dates(spark, scratch):
    t = Tables(spark, data_dir("sf0.001"))
    store = refresh.fact_store(spark, f"{scratch}/facts")
    no_gas = t.tx_gas.limit(0)
    refresh.insert_facts(store, jobs.enrich_facts(t.raw_swaps, no_gas, t.token_prices,
                                                  t.address_labels))
    before = store.read(keep_partition=True)
    dates = refresh.date_range(dt.date(2026, 7, 1), dt.date(2026, 7, 29))
    old_version = store.current_version()
    refresh.rebuild_dates(store, t.raw_swaps, t.tx_gas, t.token_prices, t.address_labels, dates)
    after = store.read(keep_partition=True)
    inside = F.col("block_date").cast("string").isin(dates)
    expected = jobs.facts_of(t).withColumn("block_date", F.to_date("block_time")).where(inside)
    assert_same_rows(after.where(inside).collect(), expected.collect(), "rebuilt")
    assert_same_rows(after.where(~inside).collect(), before.where(~inside).collect(), "kept")
    assert after.where(inside & F.col("gas_used").isNotNull()).count() > 0
    assert store.current_version() == old_version + 1


def _brute_force_replay(folder: str) -> list[tuple]:
    """Day-by-day replay in DuckDB: each run sees rows arrived by then and
    inserts the keys it has not stored yet."""
    facts_sql = oracle_queries()["swap_facts"]
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW all_{name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    for name in ("token_prices", "address_labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM all_{name}")
    stored: dict[tuple, tuple] = {}
    day = dt.date(2026, 5, 2)
    while day <= dt.date(2026, 7, 30):
        run = dt.datetime.combine(day, dt.time(2, 0))
        con.execute(f"""CREATE OR REPLACE VIEW raw_swaps AS SELECT * FROM all_raw_swaps
                        WHERE coalesce(created_at, block_time) <= TIMESTAMP '{run}'""")
        con.execute(f"""CREATE OR REPLACE VIEW tx_gas AS SELECT * FROM all_tx_gas
                        WHERE created_at IS NULL OR created_at < TIMESTAMP '{run}' + INTERVAL 1 HOUR""")
        for row in con.execute(facts_sql).fetchall():
            stored.setdefault((row[1], row[2]), row)
        day += dt.timedelta(days=1)
    return list(stored.values())


def test_daily_replay_matches_brute_force(spark):
    folder = data_dir("sf0.01")
    result = jobs.daily_incremental_facts(spark, folder)
    assert_same_rows(result.collect(), _brute_force_replay(folder), "replay")


def test_replay_resumes_after_stop(spark, scratch):
    t = Tables(spark, data_dir("sf0.001"))
    store = refresh.fact_store(spark, f"{scratch}/facts")
    args = (t.raw_swaps, t.tx_gas, t.token_prices, t.address_labels)
    # A run stopped after June 10, then resumed by a new job on the same table.
    refresh.replay_daily(store, *args, dt.date(2026, 5, 2), dt.date(2026, 7, 30), runs_per_pass=20)
    full = store.read().collect()
    stopped = refresh.fact_store(spark, f"{scratch}/facts2")
    refresh.replay_daily(stopped, *args, dt.date(2026, 5, 2), dt.date(2026, 6, 10), runs_per_pass=20)
    assert stopped.note() == "2026-06-10T02:00:00"
    resumed = refresh.fact_store(spark, f"{scratch}/facts2")
    refresh.replay_daily(resumed, *args, dt.date(2026, 5, 2), dt.date(2026, 7, 30), runs_per_pass=20)
    assert_same_rows(resumed.read().collect(), full, "resumed")


def test_backfill_gas_rerun_adds_nothing(spark, scratch):
    folder = data_dir("sf0.01")
    t = Tables(spark, folder)
    store = refresh.gas_store(spark, f"{scratch}/gas", f"{folder}/tx_gas.parquet")
    added = refresh.backfill_gas(store, t.raw_swaps, t.receipts, AS_OF)
    assert added > 0
    assert refresh.backfill_gas(store, t.raw_swaps, t.receipts, AS_OF) == 0
    table = store.read()
    assert table.count() == t.tx_gas.count() + added
    assert table.select("tx_hash").distinct().count() == table.count()


def test_daily_refresh_second_run(spark, scratch):
    folder = data_dir("sf0.001")
    t = Tables(spark, folder)
    state = refresh.RefreshState.create(spark, f"{scratch}/refresh", sf_dir=folder)
    args = (t.raw_swaps, t.receipts, t.account_code, t.token_prices, AS_OF)
    first = dict(refresh.daily_refresh(spark, state, *args).collect())
    again_state = refresh.RefreshState.create(spark, f"{scratch}/refresh", sf_dir=folder)
    second = dict(refresh.daily_refresh(spark, again_state, *args).collect())
    assert list(first) == ["prices", "labels", "gas", "facts", "export"]
    assert first["facts"] > 0 and first["export"] == first["facts"]
    assert second["labels"] == 0 and second["gas"] == 0 and second["facts"] == 0
    assert second["prices"] == first["prices"] and second["export"] == first["export"]


def test_daily_refresh_stops_at_failing_step(spark, scratch):
    folder = data_dir("sf0.001")
    t = Tables(spark, folder)
    state = refresh.RefreshState.create(spark, f"{scratch}/refresh", sf_dir=folder)
    broken_code = t.account_code.select("address")  # lacks the code column
    report = refresh.daily_refresh(spark, state, t.raw_swaps, t.receipts, broken_code,
                                   t.token_prices, AS_OF).collect()
    assert [r["step"] for r in report] == ["prices", "labels"]
    assert report[1]["row_count"] is None


def test_compaction_keeps_rows_and_note(spark, scratch):
    t = Tables(spark, data_dir("sf0.001"))
    store = refresh.fact_store(spark, f"{scratch}/facts")
    args = (t.raw_swaps, t.tx_gas, t.token_prices, t.address_labels)
    refresh.replay_daily(store, *args, dt.date(2026, 5, 2), dt.date(2026, 7, 30), runs_per_pass=30)
    before = store.read().collect()
    assert len(store._entries()) > 1
    store.compact()
    assert len(store._entries()) == 1 and store.note() == "2026-07-30T02:00:00"
    assert_same_rows(store.read().collect(), before, "compacted")


def test_reopened_table_sees_newest_of_many_versions(spark, scratch):
    # Twelve small appends, each at least one version: the newest sorts after
    # "v=9" only as a number, not as text.
    store = VersionedTable(spark, f"{scratch}/t", T.StructType([T.StructField("k", T.LongType())]))
    for i in range(12):
        store.append(spark.range(i, i + 1).withColumnRenamed("id", "k"), note=f"run {i}")
    reopened = VersionedTable(spark, f"{scratch}/t", store.schema)
    assert reopened.current_version() == store.current_version() >= 11
    assert reopened.note() == "run 11"
    assert sorted(r["k"] for r in reopened.read().collect()) == list(range(12))
    assert VersionedTable(spark, f"{scratch}/none", store.schema).current_version() is None
