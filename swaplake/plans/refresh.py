"""The stored tables and the jobs that change them.

* ``insert_facts``: enrich and insert each swap key once (first write wins).
* ``rebuild_dates``: recompute chosen block dates and swap them in as one
  new table version, repairing late gas and repeated hop numbers.
* ``replay_daily``: the 02:00 daily fact insertion over a date range, each
  run seeing only rows that had arrived by then; resumable.
* ``backfill_gas`` / ``mark_contracts`` / ``seed_labels``: dimension upkeep.
* ``daily_refresh``: prices, labels, gas, facts and export, in that order,
  stopping at the first failing step.

The daily refresh enriches only transactions with swaps that are not stored
yet. Of the history it reads the key columns alone.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from swaplake.constants import TARGET_POOLS
from swaplake.functions.hex import to_hex
from swaplake.functions.time import ts_literal
from swaplake.operators import contracts, gas
from swaplake.operators.conform import conform, stored_tables
from swaplake.operators.enrich import (SWAP_COLUMNS, filter_pools, project_facts,
                                       with_daily_prices, with_labels)
from swaplake.operators.firsts import first_by
from swaplake.operators.enrich import swap_facts as enrich_facts
from swaplake.operators.sizing import absent_from
from swaplake.plans.store import VersionedTable
from swaplake.schemas import ADDRESS_LABELS, RAW_SWAPS, SWAP_FACTS, TOKEN_PRICES, TX_GAS
from swaplake.sources import export as export_io
from swaplake.sources.label_sheet import compare_labels, parse_label_sheet

FACT_KEY = ("tx_hash", "log_index")

log = logging.getLogger(__name__)

LANDED_SWAPS = T.StructType([f for f in RAW_SWAPS.fields
                             if f.name not in ("block_number", "origin", "created_at")])


def fact_store(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, SWAP_FACTS, partition_column="block_date",
                          cluster_by=["tx_hash", "log_index"])


def gas_store(spark: SparkSession, root: str, adopt: str | None = None) -> VersionedTable:
    store = VersionedTable(spark, root, TX_GAS)
    if adopt and not store.exists():
        store.adopt(adopt)
    return store


def label_store(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, ADDRESS_LABELS)


def price_store(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, TOKEN_PRICES)


def landed_store(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, LANDED_SWAPS, partition_column="block_date",
                          cluster_by=["tx_hash", "log_index"])


def date_range(first: dt.date, last: dt.date) -> list[str]:
    days = (last - first).days
    return [(first + dt.timedelta(days=i)).isoformat() for i in range(days + 1)]


def swap_dates(raw_swaps: DataFrame, pool_ids: Iterable[str] = TARGET_POOLS) -> list[str]:
    """Block dates of target-pool swaps: a cheap two-column scan whose result
    (one value per calendar day) bounds the partitions an insert touches."""
    rows = (filter_pools(raw_swaps.select("pool_address", "block_time"), pool_ids)
            .select(F.to_date("block_time").cast("string").alias("d")).distinct().collect())
    return [r["d"] for r in rows]


def insert_facts(store: VersionedTable, facts: DataFrame, dates: Iterable[str] | None = None,
                 note: str | None = None) -> int:
    """Insert facts whose key is not stored; returns rows inserted.

    ``facts`` is enrichment output: one row per swap key, as the first copy
    is picked per key and the gas and label tables are unique on their join
    keys, so no second pass collapses repeats."""
    return store.insert_if_absent(facts, FACT_KEY, dates=dates, note=note, unique=True)


def rebuild_dates(store: VersionedTable, raw_swaps: DataFrame, tx_gas: DataFrame,
                  token_prices: DataFrame, address_labels: DataFrame, dates: Iterable[str],
                  pool_ids: Iterable[str] = TARGET_POOLS) -> int:
    """Recompute the facts of the given block dates from the current inputs
    and replace those dates in one new version; other dates are untouched.
    A swap that is stored under another date stays there."""
    dates = sorted({str(d) for d in dates})
    lo = dt.date.fromisoformat(dates[0])
    hi = dt.date.fromisoformat(dates[-1]) + dt.timedelta(days=1)
    window = raw_swaps.where(
        (F.col("block_time") >= ts_literal(dt.datetime.combine(lo, dt.time())))
        & (F.col("block_time") < ts_literal(dt.datetime.combine(hi, dt.time())))
        & F.to_date("block_time").cast("string").isin(dates))
    facts = enrich_facts(window, tx_gas, token_prices, address_labels, pool_ids)
    if store.exists():
        elsewhere = store.read(keep_partition=True).where(
            ~F.col("block_date").cast("string").isin(dates))
        facts = facts.join(elsewhere.select(*FACT_KEY), list(FACT_KEY), "left_anti")
    return store.replace_dates(facts, dates)


def swaps_to_enrich(store: VersionedTable, raw_swaps: DataFrame,
                    pool_ids: Iterable[str] = TARGET_POOLS) -> DataFrame:
    """All target-pool swaps of the transactions that have a swap not stored
    yet: hop numbers need the whole transaction, stored ones need no work."""
    swaps = filter_pools(raw_swaps, pool_ids)
    if not store.exists():
        return swaps
    absent = swaps.select(*FACT_KEY).join(store.read().select(*FACT_KEY), list(FACT_KEY), "left_anti")
    return swaps.join(absent.select("tx_hash").distinct(), "tx_hash", "left_semi")


def run_of_arrival(arrived: F.Column, run_time: dt.time) -> F.Column:
    """The first daily run (at ``run_time``) at or after an arrival time."""
    offset = F.make_dt_interval(F.lit(0), F.lit(run_time.hour), F.lit(run_time.minute),
                                F.lit(run_time.second))
    day = F.date_add(F.to_date(arrived - offset - F.expr("INTERVAL 1 MICROSECOND")), 1)
    return F.to_timestamp_ntz(day.cast("timestamp_ntz")) + offset


def facts_by_first_run(raw_swaps: DataFrame, tx_gas: DataFrame, token_prices: DataFrame,
                       address_labels: DataFrame, first_run: dt.datetime, last_run: dt.datetime,
                       chunk: tuple[dt.datetime, dt.datetime], run_time: dt.time = dt.time(2, 0),
                       pool_ids: Iterable[str] = TARGET_POOLS) -> DataFrame:
    """Facts that daily runs from ``first_run`` to ``last_run`` insert during
    the runs of ``chunk``, computed for all those runs in one pass.

    A key is inserted by the first run that sees one of its copies, and
    stored facts never change, so each key's fact is the one computed at
    that run: the earliest-created copy visible then, its rank among the
    transaction's keys visible then, and gas visible then (created before
    the run plus one hour, the gas step preceding the fact step).
    """
    arrived = F.coalesce(F.col("created_at"), F.col("block_time"))
    run = F.greatest(run_of_arrival(arrived, run_time), ts_literal(first_run))
    swaps = (filter_pools(raw_swaps.select(*SWAP_COLUMNS), pool_ids)
             .withColumn("_key_run", run).where(F.col("_key_run") <= ts_literal(chunk[1])))
    # The first run sees the copies that arrived by then; among them the
    # earliest-created wins. Ordering copies by (run, created_at, ...) and
    # keeping the first gives both, with map-side collapse of repeats.
    swaps = first_by(swaps, ["tx_hash", "log_index"], ["_key_run", "created_at"])
    tx = Window.partitionBy("tx_hash")
    seen = F.collect_list(F.struct(F.col("log_index").alias("l"),
                                   F.col("_key_run").alias("r"))).over(tx)
    hop = F.size(F.filter(seen, lambda x: (x["r"] <= F.col("_key_run"))
                          & (x["l"] < F.col("log_index")))) + 1
    swaps = (swaps.withColumn("hop_index", hop)
             .where(F.col("_key_run") >= ts_literal(chunk[0])))
    gas_rows = tx_gas.select("tx_hash", F.col("gas_used").alias("_gas"),
                             F.col("created_at").alias("_gas_at"))
    swaps = swaps.join(gas_rows, "tx_hash", "left")
    visible = F.col("_gas_at").isNull() | (
        F.col("_gas_at") < F.col("_key_run") + F.expr("INTERVAL 1 HOUR"))
    swaps = swaps.withColumn("gas_used", F.when(visible, F.col("_gas")))
    swaps = with_labels(with_daily_prices(swaps, token_prices), address_labels)
    return project_facts(swaps)


def replay_daily(store: VersionedTable, raw_swaps: DataFrame, tx_gas: DataFrame,
                 token_prices: DataFrame, address_labels: DataFrame, first_day: dt.date,
                 last_day: dt.date, run_time: dt.time = dt.time(2, 0),
                 pool_ids: Iterable[str] = TARGET_POOLS, runs_per_pass: int = 30) -> int:
    """Replay the daily insertion for each day from ``first_day`` to
    ``last_day`` in order, ``runs_per_pass`` runs per distributed pass. Each
    pass inserts only keys not yet stored and commits with the last run it
    covers as the version note, so a stopped replay resumes after it."""
    days = date_range(first_day, last_day)
    runs = [dt.datetime.combine(dt.date.fromisoformat(d), run_time) for d in days]
    done = store.note()
    done_at = dt.datetime.fromisoformat(done) if done else None
    todo = [r for r in runs if done_at is None or r > done_at]
    total = 0
    for start in range(0, len(todo), runs_per_pass):
        chunk = todo[start:start + runs_per_pass]
        facts = facts_by_first_run(raw_swaps, tx_gas, token_prices, address_labels, runs[0],
                                   runs[-1], (chunk[0], chunk[-1]), run_time, pool_ids)
        dates = swap_dates(raw_swaps.where(
            F.coalesce(F.col("created_at"), F.col("block_time")) <= ts_literal(chunk[-1])),
            pool_ids)
        total += insert_facts(store, facts, dates=dates, note=chunk[-1].isoformat())
    return total


def backfill_gas(store: VersionedTable, raw_swaps: DataFrame, receipts: DataFrame,
                 as_of: dt.datetime) -> int:
    """Append gas rows for pending transactions found in receipts."""
    pending = gas.pending_receipts(raw_swaps, store.read())
    found = gas.new_gas_rows(gas.fetch_tx_gas(pending, receipts), as_of)
    return store.insert_if_absent(found, ["tx_hash"])


def overwrite_labels(store: VersionedTable, merged: DataFrame, note: str | None = None) -> int:
    """Write a merged label table as a new version; returns its changed rows,
    counted while they are written."""
    seen = Observation()
    counted = merged.observe(seen, F.count_if("_changed").alias("changed"))
    store.overwrite(counted.drop("_changed"), note)
    return seen.get["changed"]


def mark_contracts(store: VersionedTable, raw_swaps: DataFrame, account_code: DataFrame,
                   as_of: dt.datetime) -> int:
    """Merge contract checks into the label table as a new version; returns
    rows added or whose flag or flow source changed."""
    merged = contracts.mark_contracts(raw_swaps, store.read(), account_code, as_of)
    return overwrite_labels(store, merged, store.note())


def seed_labels(store: VersionedTable, seeds: DataFrame, as_of: dt.datetime) -> int:
    fresh = contracts.seed_labels(store.read(), seeds, as_of)
    return store.insert_if_absent(fresh, ["address"])


def import_labels(store: VersionedTable, sheet: DataFrame, rejects_path: str,
                  as_of: dt.datetime) -> DataFrame:
    """Add the label file's new addresses to the stored labels and report how file
    and stored rows compare, one row per accepted address.

    Malformed and repeated addresses, and rows with overlong text, are written to
    ``rejects_path`` with a reason. Stored rows never change.
    """
    labels, rejects = parse_label_sheet(sheet)
    judged = conform(labels, stored_tables(as_of)["address_labels"])
    accepted = judged.where(F.col("faults").isNull())
    overlong = judged.where(F.col("faults").isNotNull()).select(
        to_hex("address").alias("address"), "label", "flow_source",
        F.col("is_contract").cast("string"), F.lit("overlong_text").alias("reject_reason"))
    rejects.unionByName(overlong).write.parquet(rejects_path)
    # the report compares with the version before the new rows
    report = compare_labels(accepted, store.read())
    fresh = absent_from(accepted, store.read(), ["address"])
    store.append(fresh.withColumn("updated_at", ts_literal(as_of)))
    return report


@dataclass
class RefreshState:
    """Stored tables of the daily refresh under one root."""
    prices: VersionedTable
    labels: VersionedTable
    gas: VersionedTable
    facts: VersionedTable
    export_root: str

    @classmethod
    def create(cls, spark: SparkSession, root: str, labels: DataFrame | None = None,
               tx_gas: DataFrame | None = None, sf_dir: str | None = None) -> RefreshState:
        state = cls(price_store(spark, f"{root}/prices"), label_store(spark, f"{root}/labels"),
                    gas_store(spark, f"{root}/gas"), fact_store(spark, f"{root}/facts"),
                    f"{root}/exports")
        if sf_dir is not None:
            if not state.labels.exists():
                state.labels.adopt(f"{sf_dir}/address_labels.parquet")
            if not state.gas.exists():
                state.gas.adopt(f"{sf_dir}/tx_gas.parquet")
        return state


REFRESH_REPORT = "step string, row_count bigint"


def run_steps(spark: SparkSession, steps: list[tuple[str, Callable[[], int]]]) -> DataFrame:
    """Run named steps in order, each seeing the writes before it; stop at the
    first failing one (its row count is NULL, its error goes to the log and
    later steps are absent)."""
    report = []
    for name, step in steps:
        try:
            report.append((name, int(step())))
        except Exception:
            log.exception("daily refresh stopped at step %s", name)
            report.append((name, None))
            break
    return spark.createDataFrame(report, REFRESH_REPORT)


def export_facts(spark: SparkSession, state: RefreshState, as_of: dt.datetime) -> int:
    """Write the dated export of the whole fact table; returns its data lines."""
    path = export_io.write_export(state.facts.read(), state.export_root, as_of)
    return export_io.read_export_text(spark, path).count()


def daily_refresh(spark: SparkSession, state: RefreshState, raw_swaps: DataFrame,
                  receipts: DataFrame, account_code: DataFrame, token_prices: DataFrame,
                  as_of: dt.datetime, pool_ids: Iterable[str] = TARGET_POOLS,
                  run: int | None = None) -> DataFrame:
    """Prices, labels, gas, facts and export. A fact table with a ``run`` column
    (``plans.next_day``) gets the given number in it."""
    def facts_step() -> int:
        facts = enrich_facts(swaps_to_enrich(state.facts, raw_swaps, pool_ids), state.gas.read(),
                             state.prices.read(), state.labels.read(), pool_ids)
        return insert_facts(state.facts, facts if run is None else facts.withColumn("run", F.lit(run)))

    return run_steps(spark, [
        ("prices", lambda: state.prices.overwrite(token_prices)),
        ("labels", lambda: mark_contracts(state.labels, raw_swaps, account_code, as_of)),
        ("gas", lambda: backfill_gas(state.gas, raw_swaps, receipts, as_of)),
        ("facts", facts_step),
        ("export", lambda: export_facts(spark, state, as_of)),
    ])
