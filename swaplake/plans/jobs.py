"""Runnable jobs: each takes a session and the folder of stored tables,
reads what it needs and returns its result as a DataFrame with ids shown as
lower-case hex. Stateful jobs keep their tables in a fresh folder under the
session's checkpoint folder (see ``swaplake.session``).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from swaplake.constants import API_PAGE_SWAPS, AS_OF, HOOKED_POOL, STATIC_PRICES, TARGET_POOLS
from swaplake.functions.hex import to_hex
from swaplake.operators import conform as conforming
from swaplake.operators import contracts, gas, landed, logs, quality, reports, trading
from swaplake.operators.changes import change_table
from swaplake.operators.enrich import filter_pools, swap_facts as enrich_facts, target_swaps
from swaplake.operators.fee_income import lp_fee_income as fee_income
from swaplake.operators.pools import pool_metadata as describe_pool
from swaplake.operators.pools import pool_tokens as resolve_pool_tokens
from swaplake.operators.sizing import matching
from swaplake.operators.snapshot import compare_paths, snapshot_facts as snapshot_rows
from swaplake.operators.snapshot import write_snapshot
from swaplake.plans import next_day, refresh
from swaplake.session import apply_conf, new_state_dir
from swaplake.sources import export as export_io
from swaplake.sources.label_sheet import parse_label_sheet
from swaplake.sources.node_replies import lookup_outcomes
from swaplake.sources.paged_replies import good_pages, page_runs, pages_to_land
from swaplake.sources.responses import first_delivery, split_tagged, swap_elements, tag_responses
from swaplake.sources.responses import type_elements
from swaplake.sources.tables import Tables, scan_table, table_path
from swaplake.streaming import streams


def hexed(df: DataFrame) -> DataFrame:
    """Show every binary column as lower-case hex text."""
    return df.select([to_hex(f.name).alias(f.name) if isinstance(f.dataType, T.BinaryType)
                      else F.col(f.name) for f in df.schema.fields])


def _tables(spark: SparkSession, sf_dir: str) -> Tables:
    apply_conf(spark)
    return Tables(spark, sf_dir)


def facts_of(t: Tables, pool_ids=TARGET_POOLS, gas: bool = True, labels: bool = True) -> DataFrame:
    """Fact rows (bytes) computed from the stored tables, with the joins a job needs."""
    return enrich_facts(t.raw_swaps, t.tx_gas, t.token_prices, t.address_labels, pool_ids,
                        gas=gas, labels=labels)


# -- enrichment and the fact table ------------------------------------------

def swap_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich target-pool swaps and insert them once into a fresh fact table;
    returns the stored table."""
    t = _tables(spark, sf_dir)
    store = refresh.fact_store(spark, new_state_dir(spark, "facts"))
    refresh.insert_facts(store, facts_of(t))
    return hexed(store.read())


def rebuild_fact_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the facts of July 1-29 from the current inputs into a fact
    table and return the rows of those dates after the job."""
    t = _tables(spark, sf_dir)
    store = refresh.fact_store(spark, new_state_dir(spark, "facts"))
    dates = refresh.date_range(dt.date(2026, 7, 1), dt.date(2026, 7, 29))
    refresh.rebuild_dates(store, t.raw_swaps, t.tx_gas, t.token_prices, t.address_labels, dates)
    out = store.read(keep_partition=True).where(F.col("block_date").cast("string").isin(dates))
    return hexed(out.drop("block_date"))


def daily_incremental_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    store = refresh.fact_store(spark, new_state_dir(spark, "facts"))
    refresh.replay_daily(store, t.raw_swaps, t.tx_gas, t.token_prices, t.address_labels,
                         dt.date(2026, 5, 2), dt.date(2026, 7, 30))
    return hexed(store.read())


def daily_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    state = refresh.RefreshState.create(spark, new_state_dir(spark, "refresh"),
                                        t.address_labels, t.tx_gas, sf_dir)
    return refresh.daily_refresh(spark, state, t.raw_swaps, t.receipts, t.account_code,
                                 t.token_prices, AS_OF)


def next_day_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The daily refresh of the history, then that of the next day on what has
    arrived and changed since; returns the fact table with the run of each row."""
    t = _tables(spark, sf_dir)
    root = new_state_dir(spark, "next_day")
    state = refresh.RefreshState.create(spark, root, t.address_labels, t.tx_gas, sf_dir)
    state = replace(state, facts=next_day.run_fact_store(spark, f"{root}/run_facts"))
    runs = [refresh.daily_refresh(spark, state, t.raw_swaps, t.receipts, t.account_code,
                                      t.token_prices, AS_OF, run=1),
                next_day.refresh_next_day(spark, state, t.raw_swaps,
                                          next_day.NewDay(t.next_swaps, t.next_changes), t.receipts,
                                          t.account_code, t.token_prices,
                                          AS_OF + dt.timedelta(days=1), run=2)]
    for report in runs:
        stopped = report.where("row_count IS NULL").first()
        if stopped:
            raise RuntimeError(f"the refresh stopped at step {stopped['step']}")
    return hexed(state.facts.read())


def refresh_day_sums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored sums per pool and day over two daily runs; the second renews only
    the days that it adds facts to."""
    t = _tables(spark, sf_dir)
    root = new_state_dir(spark, "day_sums")
    facts = next_day.run_fact_store(spark, f"{root}/facts")
    sums = next_day.day_sum_store(spark, f"{root}/sums")
    refresh.insert_facts(facts, facts_of(t, gas=False, labels=False).withColumn("run", F.lit(1)))
    next_day.renew_day_sums(sums, facts, t.tokens, 1)
    next_day.insert_day_facts(facts, t.raw_swaps, t.next_swaps, 2, t.tx_gas,
                              change_table(t.token_prices, t.next_changes, "price"),
                              t.address_labels, gas=False, labels=False)
    next_day.renew_day_sums(sums, facts, t.tokens, 2)
    return hexed(sums.read())


def snapshot_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    labels, _ = parse_label_sheet(t.label_sheet)
    rows = snapshot_rows(t.raw_swaps, t.receipts, labels, STATIC_PRICES, TARGET_POOLS)
    write_snapshot(rows, new_state_dir(spark, "snapshots"), AS_OF)
    return hexed(rows)


def compare_enrichment_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    labels, _ = parse_label_sheet(t.label_sheet)
    snap = snapshot_rows(t.raw_swaps, t.receipts, labels, STATIC_PRICES, TARGET_POOLS)
    return compare_paths(facts_of(t), snap)


# -- fact reports -------------------------------------------------------------

def row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return landed.row_counts(t.raw_swaps, facts_of(t, gas=False))


def enrichment_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.enrichment_rates(facts_of(_tables(spark, sf_dir)))


def flow_source_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.flow_source_breakdown(facts_of(_tables(spark, sf_dir), gas=False))


def multi_hop_txs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return hexed(reports.multi_hop_txs(facts_of(_tables(spark, sf_dir), gas=False, labels=False)))


def top_multi_hop_txs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return hexed(reports.top_multi_hop_txs(facts_of(_tables(spark, sf_dir), gas=False, labels=False), 5))


def daily_pool_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return hexed(reports.daily_pool_volume(facts_of(t, gas=False, labels=False), t.tokens, dt.date(2026, 5, 1)))


def pool_day_flow_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return hexed(reports.pool_day_flow_volume(facts_of(t, gas=False), t.tokens))


def pool_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return hexed(reports.pool_totals(facts_of(t, gas=False, labels=False), t.tokens))


def gas_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.gas_summary(facts_of(_tables(spark, sf_dir)))


def gas_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.gas_rows(facts_of(_tables(spark, sf_dir)))


def tx_gas_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.tx_gas_by_day(facts_of(_tables(spark, sf_dir)))


def approx_gas_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.gas_quantiles(facts_of(_tables(spark, sf_dir)))


def trader_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return hexed(reports.trader_totals(target_swaps(t.raw_swaps), t.address_labels))


def top_traders(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return hexed(reports.top_traders(target_swaps(t.raw_swaps), t.address_labels, 10))


def trader_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return hexed(reports.trader_activity(facts_of(t, gas=False, labels=False), t.tokens))


def trader_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.trader_retention(target_swaps(_tables(spark, sf_dir).raw_swaps))


def flow_markouts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return hexed(reports.flow_markouts(facts_of(_tables(spark, sf_dir), gas=False)))


def compare_pool_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return hexed(trading.compare_pool_rates(facts_of(_tables(spark, sf_dir), gas=False, labels=False)))


def trader_gains(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return hexed(trading.trader_gains(facts_of(t, gas=False, labels=False), t.tokens))


def contract_share_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.contract_share_daily(facts_of(_tables(spark, sf_dir), gas=False))


def unpriced_swaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return hexed(reports.unpriced_swaps(facts_of(t, gas=False, labels=False), t.token_prices))


def swap_size_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return hexed(reports.swap_size_buckets(facts_of(t, gas=False, labels=False), t.tokens))


def enriched_swaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    return hexed(reports.latest_facts(facts_of(_tables(spark, sf_dir)), 100))


def daily_volume_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return hexed(reports.rows_since(facts_of(_tables(spark, sf_dir), gas=False, labels=False), dt.date(2026, 7, 23)))


def tx_hops(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.tx_hops(facts_of(_tables(spark, sf_dir)))


def pool_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return resolve_pool_tokens(t.pools, t.tokens)


def pool_metadata(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return describe_pool(t.pools, t.tokens, facts_of(t), HOOKED_POOL)


# -- landed swap reports ------------------------------------------------------

def latest_swap(spark: SparkSession, sf_dir: str) -> DataFrame:
    return landed.latest_swap(_tables(spark, sf_dir).raw_swaps)


def swaps_per_pool(spark: SparkSession, sf_dir: str) -> DataFrame:
    return hexed(landed.swaps_per_pool(_tables(spark, sf_dir).raw_swaps, TARGET_POOLS))


def approx_distinct_traders(spark: SparkSession, sf_dir: str) -> DataFrame:
    return hexed(landed.approx_distinct_traders(_tables(spark, sf_dir).raw_swaps))


def approx_top_senders(spark: SparkSession, sf_dir: str) -> DataFrame:
    return hexed(landed.top_senders(_tables(spark, sf_dir).raw_swaps, 0.01))


def conform_raw_swaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    conformed = landed.conform_raw_swaps(t.raw_swaps)
    root = new_state_dir(spark, "conform")
    conformed.where(F.col("reject_reason").isNotNull()).write.parquet(f"{root}/rejects")
    return hexed(conformed)


def conform_stores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the accepted and the rejected rows of the gas, label and fact tables
    apart; returns the NULLs and breaches of every declared column."""
    t = _tables(spark, sf_dir)
    root = new_state_dir(spark, "conform_stores")
    # read with the columns the files have: one that is absent is filled, a NULL is not
    rows = {name: scan_table(spark, table_path(sf_dir, name)) for name in ("tx_gas", "address_labels")}
    counts = []
    for name, declared in conforming.stored_tables(AS_OF).items():
        judged = conforming.conform(rows[name] if name in rows else facts_of(t), declared)
        (judged.withColumn("accepted", F.col("faults").isNull())
         .write.partitionBy("accepted").parquet(f"{root}/{name}"))
        written = spark.read.schema(judged.schema).parquet(f"{root}/{name}")
        counts.append(conforming.count_breaches(written, declared, name))
    return reduce(DataFrame.unionByName, counts)


def dedupe_raw_swaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    return hexed(landed.dedupe_raw_swaps(_tables(spark, sf_dir).raw_swaps))


def duplicate_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    return landed.duplicate_deliveries(_tables(spark, sf_dir).raw_swaps)


def late_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return landed.late_arrivals(_tables(spark, sf_dir).raw_swaps, 1.0)


def origin_flow(spark: SparkSession, sf_dir: str) -> DataFrame:
    return hexed(landed.origin_flow(_tables(spark, sf_dir).raw_swaps))


def pool_route_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return hexed(landed.pool_route_pairs(_tables(spark, sf_dir).raw_swaps))


def hourly_pool_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    return hexed(landed.hourly_pool_activity(_tables(spark, sf_dir).raw_swaps, TARGET_POOLS))


def implied_daily_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return hexed(landed.implied_daily_prices(t.raw_swaps, t.tokens))


def label_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return landed.label_coverage(t.raw_swaps, t.address_labels)


def recent_swaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    return hexed(landed.recent_swaps(_tables(spark, sf_dir).raw_swaps, HOOKED_POOL, 10))


def swaps_in_pools(spark: SparkSession, sf_dir: str) -> DataFrame:
    return hexed(landed.swaps_in_pools(_tables(spark, sf_dir).raw_swaps, TARGET_POOLS))


# -- checks -------------------------------------------------------------------

def check_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return quality.check_counts(t.raw_swaps, facts_of(t, gas=False, labels=False))


def check_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.check_freshness(_tables(spark, sf_dir).raw_swaps, AS_OF)


def check_pool_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.check_pool_coverage(_tables(spark, sf_dir).raw_swaps, TARGET_POOLS)


def check_enrichment(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.check_enrichment(facts_of(_tables(spark, sf_dir)))


def check_hop_indices(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.check_hop_indices(facts_of(_tables(spark, sf_dir), gas=False, labels=False))


def _export_of_facts(spark: SparkSession, t: Tables, facts: DataFrame | None = None) -> str:
    facts = facts_of(t) if facts is None else facts
    return export_io.write_export(facts, new_state_dir(spark, "exports"), AS_OF)


def check_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return quality.check_export(spark, _export_of_facts(spark, t))


def validation_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    # Four checks read the facts; keep them (memory, spilling to disk) for
    # the report instead of enriching four times. A lost block is recomputed.
    facts = facts_of(t).persist(StorageLevel.MEMORY_AND_DISK)
    raw = t.raw_swaps
    checks = {
        "counts": lambda: quality.check_counts(raw, facts),
        "freshness": lambda: quality.check_freshness(raw, AS_OF),
        "pool_coverage": lambda: quality.check_pool_coverage(raw, TARGET_POOLS),
        "enrichment": lambda: quality.check_enrichment(facts),
        "hop_indices": lambda: quality.check_hop_indices(facts),
        "export": lambda: quality.check_export(spark, _export_of_facts(spark, t, facts)),
    }
    try:
        return quality.validation_report(spark, checks)
    finally:
        facts.unpersist()


# -- exports ------------------------------------------------------------------

def export_facts_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return export_io.read_export_text(spark, _export_of_facts(spark, t))


def read_export_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    path = _export_of_facts(spark, t)
    facts, rejects = export_io.read_export(spark, path)
    return hexed(facts)


# -- labels and gas -----------------------------------------------------------

def pending_receipts(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return hexed(gas.pending_receipts(t.raw_swaps, t.tx_gas))


def fetch_tx_gas(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return hexed(gas.fetch_tx_gas(gas.pending_receipts(t.raw_swaps, t.tx_gas), t.receipts))


def backfill_gas(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    store = refresh.gas_store(spark, new_state_dir(spark, "gas"), f"{sf_dir}/tx_gas.parquet")
    refresh.backfill_gas(store, t.raw_swaps, t.receipts, AS_OF)
    return hexed(store.read())


def fetch_receipts_live(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Settle the pending transactions by the node's replies: store the gas found and
    return one outcome per transaction, with those to be tried again."""
    t = _tables(spark, sf_dir)
    root = new_state_dir(spark, "node_lookups")
    store = refresh.gas_store(spark, f"{root}/gas", f"{sf_dir}/tx_gas.parquet")
    pending = gas.pending_receipts(t.raw_swaps, store.read())
    lookup_outcomes(pending, t.node_replies).write.parquet(f"{root}/outcomes")
    outcomes = spark.read.parquet(f"{root}/outcomes")
    store.append(gas.new_gas_rows(outcomes.where("outcome = 'found'"), AS_OF))
    return hexed(outcomes)


def pending_addresses(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    return hexed(contracts.pending_addresses(t.raw_swaps, t.address_labels))


def fetch_account_code(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    pending = contracts.pending_addresses(t.raw_swaps, t.address_labels)
    return hexed(contracts.fetch_account_code(pending, t.account_code))


def classify_contracts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return hexed(contracts.classify_contracts(_tables(spark, sf_dir).account_code))


def upsert_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    merged = contracts.merge_labels(t.address_labels, contracts.classify_contracts(t.account_code),
                                    AS_OF).drop("_changed")
    store = refresh.label_store(spark, new_state_dir(spark, "labels"))
    store.overwrite(merged)
    return hexed(store.read())


def mark_contracts(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    store = refresh.label_store(spark, new_state_dir(spark, "labels"))
    store.adopt(f"{sf_dir}/address_labels.parquet")
    refresh.mark_contracts(store, t.raw_swaps, t.account_code, AS_OF)
    return hexed(store.read())


def seed_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    store = refresh.label_store(spark, new_state_dir(spark, "labels"))
    store.adopt(f"{sf_dir}/address_labels.parquet")
    refresh.seed_labels(store, contracts.seed_frame(spark), AS_OF)
    return hexed(store.read())


def load_label_sheet(spark: SparkSession, sf_dir: str) -> DataFrame:
    labels, rejects = parse_label_sheet(_tables(spark, sf_dir).label_sheet)
    rejects.write.parquet(f"{new_state_dir(spark, 'label_sheet')}/rejects")
    return hexed(labels)


# -- chain logs and API responses --------------------------------------------

def route_chain_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return hexed(logs.route_chain_logs(_tables(spark, sf_dir).swap_logs))


def decode_swap_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    swaps, rejects = logs.decode_swap_logs(t.swap_logs, t.pools)
    rejects.write.parquet(f"{new_state_dir(spark, 'swap_logs')}/rejects")
    return hexed(swaps)


def decode_pool_inits(spark: SparkSession, sf_dir: str) -> DataFrame:
    pools, _ = logs.decode_pool_inits(_tables(spark, sf_dir).swap_logs)
    return hexed(pools)


def decode_liquidity_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    events, _ = logs.decode_liquidity_events(_tables(spark, sf_dir).swap_logs)
    return hexed(events)


def pool_liquidity_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    events, _ = logs.decode_liquidity_events(_tables(spark, sf_dir).swap_logs)
    return hexed(logs.pool_liquidity_daily(events))


def liquidity_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    events, _ = logs.decode_liquidity_events(_tables(spark, sf_dir).swap_logs)
    return hexed(logs.liquidity_profile(events))


def lp_fee_income(spark: SparkSession, sf_dir: str) -> DataFrame:
    swap_logs = _tables(spark, sf_dir).swap_logs
    events, _ = logs.decode_liquidity_events(swap_logs)
    return hexed(fee_income(swap_logs, events))


def ingest_swap_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    root = new_state_dir(spark, "responses")
    # Parse the bodies once into a stored table; errors, rejects and landed
    # swaps are then scans of it, and a lost executor re-reads it instead of
    # parsing again.
    tag_responses(t.swap_responses).write.parquet(f"{root}/tagged")
    elements, errors = split_tagged(spark.read.parquet(f"{root}/tagged"))
    swaps, rejects = type_elements(elements)
    errors.write.parquet(f"{root}/errors")
    rejects.write.parquet(f"{root}/rejects")
    store = refresh.landed_store(spark, f"{root}/landed")
    store.insert_if_absent(first_delivery(swaps), ["tx_hash", "log_index"])
    return hexed(store.read())


def pull_swaps_api(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the swaps of complete target-pool requests as files; returns every such
    request with its pages, landed swaps or first missing page."""
    t = _tables(spark, sf_dir)
    root = new_state_dir(spark, "api_pull")
    requests = filter_pools(t.api_requests, TARGET_POOLS)
    good_pages(matching(t.api_replies, requests, ["request_id"])).write.parquet(f"{root}/pages")
    pages = spark.read.parquet(f"{root}/pages")
    runs = page_runs(requests, pages, API_PAGE_SWAPS)
    landing = pages_to_land(runs, pages).withColumnRenamed("request_id", "response_id")
    swaps, rejects = type_elements(swap_elements(landing))
    rejects.write.parquet(f"{root}/rejects")
    store = refresh.landed_store(spark, f"{root}/landed")
    store.insert_if_absent(first_delivery(swaps), ["tx_hash", "log_index"])
    return hexed(runs)


# -- streams ------------------------------------------------------------------

def stream_swaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Follow the chain log files as a stream until caught up; returns the
    stored swap table."""
    t = _tables(spark, sf_dir)
    root = new_state_dir(spark, "stream_swaps")
    q = streams.stream_swaps(spark, f"{sf_dir}/swap_logs.parquet*", t.pools, f"{root}/tables",
                             f"{root}/checkpoint")
    q.awaitTermination()
    swaps, _ = streams.swap_log_stores(spark, f"{root}/tables")
    return hexed(swaps.read())


def stream_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _tables(spark, sf_dir)
    root = new_state_dir(spark, "stream_facts")
    q = streams.stream_facts(spark, f"{sf_dir}/raw_swaps.parquet*", t.tx_gas, t.token_prices,
                             t.address_labels, f"{root}/tables", f"{root}/checkpoint")
    q.awaitTermination()
    return hexed(refresh.fact_store(spark, f"{root}/tables/facts").read())


def stream_pool_day_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    _tables(spark, sf_dir)
    root = new_state_dir(spark, "stream_counts")
    q = streams.stream_pool_day_counts(spark, f"{sf_dir}/raw_swaps.parquet*", f"{root}/tables",
                                       f"{root}/checkpoint")
    q.awaitTermination()
    return hexed(streams.pool_day_count_store(spark, f"{root}/tables").read())
