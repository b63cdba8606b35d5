"""A second day on stored tables, held against a plain replay of both days."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict
from dataclasses import replace
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import assert_same_rows
from swaplake.constants import AS_OF, TARGET_POOLS
from swaplake.operators.changes import apply_changes, last_changes
from swaplake.plans import jobs, next_day, refresh
from swaplake.schemas import CHANGES, TX_GAS
from swaplake.sources.tables import Tables

POOLS = {bytes.fromhex(p) for p in TARGET_POOLS}
PAIR = ("token0", "token1")


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def after_none(value):
    return (value is None, value)


class Replay:
    """The state of the daily refresh in dictionaries."""

    def __init__(self, folder: str):
        self.swaps = table(folder, "raw_swaps")
        self.receipts = {r["tx_hash"]: r["gas_used"] for r in table(folder, "receipts")}
        self.gas = {r["tx_hash"]: r["gas_used"] for r in table(folder, "tx_gas")}
        self.labels = {r["address"]: [r["is_contract"], r["flow_source"]]
                       for r in table(folder, "address_labels")}
        self.code = {r["address"]: r["code"] for r in table(folder, "account_code")}
        self.prices = {(r["price_date"], r["token_address"]): r["price_usd"]
                       for r in table(folder, "token_prices")}
        self.facts: dict[tuple, tuple] = {}

    def change(self, folder: str) -> None:
        self.swaps += table(folder, "next_swaps")
        for c in sorted(table(folder, "next_changes"), key=lambda c: c["change_id"]):
            if c["kind"] == "receipt" and c["gas_used"] is not None:
                self.receipts[c["id"]] = c["gas_used"]
            elif c["kind"] == "label":
                self.labels[c["id"]] = [c["is_contract"], c["flow_source"]]
            elif c["kind"] == "price" and None not in (c["price_date"], c["price_usd"]):
                self.prices[c["price_date"], c["id"]] = c["price_usd"]

    def run(self, number: int) -> None:
        for s in self.swaps:
            who = s["sender"]
            flag, source = self.labels.get(who, (False, None))
            if flag is False and who in self.code:
                is_contract = len(self.code[who]) >= 3
                self.labels[who] = [is_contract, "Contract" if is_contract else source or "EOA"]
            if s["tx_hash"] in self.receipts:
                self.gas.setdefault(s["tx_hash"], self.receipts[s["tx_hash"]])
        copies, hops = defaultdict(list), defaultdict(set)
        for s in self.swaps:
            if s["pool_address"] in POOLS:
                copies[s["tx_hash"], s["log_index"]].append(s)
                hops[s["tx_hash"]].add(s["log_index"])
        for key, rows in copies.items():
            if key not in self.facts:
                s = min(rows, key=lambda r: (after_none(r["created_at"]), r["block_time"], r["block_number"]))
                flag, source = self.labels.get(s["sender"], (None, None))
                prices = [self.prices.get((s["block_time"].date(), s[t]), Decimal(0)) for t in PAIR]
                self.facts[key] = (
                    s["block_time"], s["tx_hash"].hex(), s["log_index"], s["pool_address"].hex(),
                    s["token0"].hex(), s["token1"].hex(), s["amount0"], s["amount1"], *prices,
                    s["sender"].hex(), bool(flag), "Other" if source is None else source,
                    1 + sum(i < key[1] for i in hops[key[0]]), self.gas.get(key[0]), number)


def replayed(folder: str) -> Replay:
    replay = Replay(folder)
    replay.run(1)
    replay.change(folder)
    replay.run(2)
    return replay


def test_two_days_equal_a_replay(spark):
    folder = data_dir("sf0.01")
    expected = replayed(folder).facts.values()
    assert {f[-1] for f in expected} == {1, 2}
    assert_same_rows(jobs.next_day_refresh(spark, folder).collect(), expected, "two days")


def test_rerun_of_the_second_day_adds_nothing(spark, scratch):
    folder = data_dir("sf0.001")
    t = Tables(spark, folder)
    state = refresh.RefreshState.create(spark, scratch, sf_dir=folder)
    state = replace(state, facts=next_day.run_fact_store(spark, f"{scratch}/run_facts"))
    refresh.daily_refresh(spark, state, t.raw_swaps, t.receipts, t.account_code, t.token_prices, AS_OF, run=1)
    day = next_day.NewDay(t.next_swaps, t.next_changes)

    def second_day() -> dict:
        report = next_day.refresh_next_day(spark, state, t.raw_swaps, day, t.receipts, t.account_code,
                                           t.token_prices, AS_OF + dt.timedelta(days=1), run=2)
        return dict(map(tuple, report.collect()))

    first = second_day()
    labels, facts = state.labels.read().drop("updated_at").collect(), state.facts.read().collect()
    again = second_day()
    assert min(first.values()) > 0
    assert (again["labels"], again["gas"], again["facts"]) == (0, 0, 0)
    assert (again["prices"], again["export"]) == (first["prices"], first["export"])
    assert_same_rows(state.labels.read().drop("updated_at").collect(), labels, "labels")
    assert_same_rows(state.facts.read().collect(), facts, "facts")
    assert sorted(os.listdir(f"{scratch}/exports")) == ["20260730", "20260731"]


def test_day_sums_equal_sums_over_all_facts(spark):
    folder = data_dir("sf0.01")
    decimals = {r["address"].hex(): r["decimals"] for r in table(folder, "tokens")}
    sums = {}
    for f in replayed(folder).facts.values():
        usd = next((abs(int(f[6 + i])) / 10 ** decimals[f[4 + i]] * float(f[8 + i]) for i in (0, 1)
                    if f[8 + i] > 0 and decimals.get(f[4 + i]) is not None), None)
        sums.setdefault((f[3], f[0].date()), []).append((usd, f[-1]))
    expected = [(*day, len(v), sum(u is None for u, _ in v), math.fsum(u or 0 for u, _ in v),
                 max(run for _, run in v)) for day, v in sums.items()]
    stored = jobs.refresh_day_sums(spark, folder)
    assert_same_rows(stored.collect(), expected, "day sums")
    totals = next_day.totals_of_day_sums(stored).collect()
    for row in totals:
        mine = [e for e in expected if e[0] == row["pool_address"]]
        assert row["total_swap_count"] == sum(e[2] for e in mine)
        assert math.isclose(row["total_volume_usd"], sum(e[4] for e in mine), rel_tol=1e-9)


def test_last_complete_change_counts(spark):
    at = dt.datetime(2026, 7, 30, 12)
    log = spark.createDataFrame([
        (1, at, "receipt", b"a", 10, 1, None, None, None, None, None),
        (4, at, "receipt", b"a", None, 9, None, None, None, None, None),   # no gas: passed over
        (3, at, "receipt", b"a", 30, None, None, None, None, None, None),  # the last complete one
        (2, at, "receipt", b"b", 20, 2, None, None, None, None, None),
        (5, at, "receipts", b"b", 99, 2, None, None, None, None, None),    # another kind
    ], CHANGES)
    changes = last_changes(log, "receipt")
    assert sorted(map(tuple, changes.select("tx_hash", "change_id", "gas_used", "gas_price").collect())) == [
        (b"a", 3, 30, None), (b"b", 2, 20, 2)]
    old = dt.datetime(2026, 1, 1)
    stored = spark.createDataFrame([(b"a", 1, 7, old), (b"c", 5, 5, old)], TX_GAS)
    after = apply_changes(stored, changes, ["tx_hash"], ("gas_used", "gas_price"),
                          {"created_at": F.col("changed_at")})
    assert sorted(map(tuple, after.collect())) == [
        (b"a", 30, None, old), (b"b", 20, 2, at), (b"c", 5, 5, old)]
