"""The daily refresh on a day that adds to stored tables.

The first run enriches the whole history. Each later run gets what has
arrived since: new swap events and a log of changes to receipts, labels and
prices. It looks up gas and contract code only for what the day touches,
ranks a late hop among all swaps of its transaction, and adds the facts whose
key is not stored yet. History is scanned for the keys of the day and never
shuffled while the day is small. Stored facts never change; each carries the
number of the run that inserted it.

``renew_day_sums`` keeps volume sums per pool and day beside the facts and
computes only the days that a run added to.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from swaplake.constants import TARGET_POOLS
from swaplake.operators import contracts, gas
from swaplake.operators.changes import KINDS, apply_changes, change_table, last_changes
from swaplake.operators.enrich import SWAP_COLUMNS, filter_pools
from swaplake.operators.enrich import swap_facts as enrich_facts
from swaplake.operators.reports import daily_pool_volume
from swaplake.operators.sizing import absent_from, broadcast_if_small, matching
from swaplake.plans.refresh import (FACT_KEY, RefreshState, export_facts, overwrite_labels,
                                    run_steps)
from swaplake.plans.store import VersionedTable
from swaplake.schemas import SWAP_FACTS

RUN_FACTS = T.StructType([*SWAP_FACTS.fields, T.StructField("run", T.IntegerType())])

DAY_SUMS = T.StructType([
    T.StructField("pool_address", T.BinaryType()), T.StructField("block_date", T.DateType()),
    T.StructField("swaps", T.LongType()), T.StructField("unpriced_swaps", T.LongType()),
    T.StructField("volume_usd", T.DoubleType()), T.StructField("run", T.IntegerType())])


def run_fact_store(spark: SparkSession, root: str) -> VersionedTable:
    """A fact table whose rows carry the number of their run."""
    return VersionedTable(spark, root, RUN_FACTS, partition_column="block_date",
                          cluster_by=["tx_hash", "log_index"])


def day_sum_store(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, DAY_SUMS, partition_column="block_date")


@dataclass(frozen=True)
class NewDay:
    """What arrived since the last run: swap events and a change log."""
    swaps: DataFrame
    changes: DataFrame


def insert_day_facts(store: VersionedTable, landed: DataFrame, arrived: DataFrame, run: int,
                     tx_gas: DataFrame, token_prices: DataFrame, address_labels: DataFrame,
                     pool_ids: Iterable[str] = TARGET_POOLS, **joins: bool) -> int:
    """Insert the facts of arrived swaps whose key is not stored; returns their
    number. ``landed`` is the history without them: it gives the other hops and
    copies of the same transactions. ``joins`` are those of ``swap_facts``."""
    keys = filter_pools(arrived, pool_ids).select(*FACT_KEY).distinct()
    new = absent_from(keys, store.read(), FACT_KEY)
    swaps = matching(filter_pools(landed.select(*SWAP_COLUMNS), pool_ids).unionByName(
        filter_pools(arrived.select(*SWAP_COLUMNS), pool_ids)), new, ["tx_hash"])
    facts = enrich_facts(swaps, tx_gas, token_prices, address_labels, pool_ids, **joins)
    return store.append(matching(facts, new, FACT_KEY).withColumn("run", F.lit(run)))


def check_new_senders(state: RefreshState, landed: DataFrame, day: NewDay, account_code: DataFrame,
                      as_of: dt.datetime) -> int:
    """Apply the day's label edits and check the code of the day's senders and of
    edited senders, in one new version of the label table; returns rows that the
    checks added or changed.

    Everybody else was checked by the run before. The version's note names the last
    edit applied, so a rerun does not apply an edit over the check that followed it.
    """
    done = int(state.labels.note() or -1)
    log = day.changes.where(F.col("change_id") > done)
    edits = last_changes(log, "label")
    newest = log.agg(F.max("change_id")).first()[0]
    labels = change_table(state.labels.read(), log, "label")
    edited = matching(landed.select("sender"), edits.withColumnRenamed("address", "sender"), ["sender"])
    senders = day.swaps.select("sender").union(edited)
    merged = contracts.mark_contracts(senders, labels, account_code, as_of)
    return overwrite_labels(state.labels, merged, str(done if newest is None else newest))


def look_up_new_gas(state: RefreshState, landed: DataFrame, day: NewDay, receipts: DataFrame,
                    as_of: dt.datetime) -> int:
    """Append gas found for the day's transactions and for older ones whose
    receipt has changed; returns rows appended. Stored gas stays as it is."""
    changed = last_changes(day.changes, "receipt")
    txs = day.swaps.select("tx_hash").union(matching(landed.select("tx_hash"), changed, ["tx_hash"]))
    pending = absent_from(txs.distinct(), state.gas.read(), ["tx_hash"])
    sources = apply_changes(matching(receipts, pending, ["tx_hash"]), changed, ["tx_hash"],
                            KINDS["receipt"].sets)
    return state.gas.append(gas.new_gas_rows(gas.fetch_tx_gas(pending, sources), as_of))


def refresh_next_day(spark: SparkSession, state: RefreshState, landed: DataFrame, day: NewDay,
                     receipts: DataFrame, account_code: DataFrame, token_prices: DataFrame,
                     as_of: dt.datetime, run: int,
                     pool_ids: Iterable[str] = TARGET_POOLS) -> DataFrame:
    """The steps of the daily refresh for one more day, with their row counts.

    ``landed``, ``receipts`` and ``token_prices`` are the inputs of the run before.
    A rerun of the same day adds no fact, no gas and no label.
    """
    return run_steps(spark, [
        ("prices", lambda: state.prices.overwrite(change_table(token_prices, day.changes, "price"))),
        ("labels", lambda: check_new_senders(state, landed, day, account_code, as_of)),
        ("gas", lambda: look_up_new_gas(state, landed, day, receipts, as_of)),
        ("facts", lambda: insert_day_facts(state.facts, landed, day.swaps, run, state.gas.read(),
                                           state.prices.read(), state.labels.read(), pool_ids)),
        ("export", lambda: export_facts(spark, state, as_of)),
    ])


def renew_day_sums(sums: VersionedTable, facts: VersionedTable, tokens: DataFrame, run: int) -> int:
    """Bring the stored sums up to date with the facts that ``run`` inserted;
    returns the pool days renewed.

    Only the dates with new facts are read. On those dates, a pool without new facts keeps its row.
    """
    stored = facts.read(keep_partition=True)
    touched = stored.where(F.col("run") == run).select("pool_address", "block_date").distinct()
    dates = [str(r[0]) for r in touched.select("block_date").distinct().collect()]
    if not dates:
        return 0
    on_dates = F.col("block_date").isin([dt.date.fromisoformat(d) for d in dates])
    days = ["pool_address", "block_date"]
    touched = broadcast_if_small(touched)
    renewed = daily_pool_volume(stored.where(on_dates).join(touched, days, "left_semi"), tokens)
    kept = sums.read().where(on_dates).join(touched, days, "left_anti")
    sums.replace_dates(renewed.withColumn("run", F.lit(run)).unionByName(kept), dates)
    return sums.read().where(on_dates & (F.col("run") == run)).count()


def totals_of_day_sums(day_sums: DataFrame) -> DataFrame:
    """Each pool's facts and USD volume over all time, from its stored days."""
    return day_sums.groupBy("pool_address").agg(
        F.sum("swaps").alias("total_swap_count"), F.sum("unpriced_swaps").alias("unpriced_swaps"),
        F.sum("volume_usd").alias("total_volume_usd"))
