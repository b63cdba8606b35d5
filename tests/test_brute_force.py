"""Jobs without cross-check SQL, compared with plain-Python versions over the
same tables (or with exact answers for the approximate ones)."""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq

from conftest import data_dir
from helpers import assert_same_rows
from swaplake.constants import (CHAIN_ID, MANAGER_CONTRACT, MODIFY_LIQUIDITY_TOPIC, START_BLOCK,
                                STATIC_PRICES, SWAP_TOPIC, TARGET_POOLS)
from swaplake.plans import jobs


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def signed(word: bytes) -> int:
    v = int.from_bytes(word, "big")
    return v - (1 << 256) if v >> 255 else v


def selected(folder: str, topic: str) -> list[dict]:
    out = []
    for r in rows(folder, "swap_logs"):
        t = r["topics"]
        if (r["chain_id"] == CHAIN_ID and r["block_number"] >= START_BLOCK
                and r["address"].hex() == MANAGER_CONTRACT and t and t[0].hex() == topic):
            out.append(r)
    return out


def test_decode_swap_logs_brute_force(spark):
    folder = data_dir("sf0.01")
    pools = {p["id"]: p for p in rows(folder, "pools")}
    want = {}
    for r in selected(folder, SWAP_TOPIC):
        data = r["data"]
        if len(r["topics"]) != 3 or len(data) != 192:
            continue
        a0, a1 = signed(data[:32]), signed(data[32:64])
        if max(abs(a0), abs(a1)) >= 10**38:
            continue
        pool = pools.get(r["topics"][1])
        want.setdefault((r["tx_hash"], r["log_index"]), (
            r["block_time"], r["block_number"], r["tx_hash"].hex(), r["log_index"],
            r["topics"][1].hex(), pool["token0"].hex() if pool else None,
            pool["token1"].hex() if pool else None, a0, a1, r["topics"][2][12:].hex(),
            r["origin"].hex() if r["origin"] is not None else None))
    got = jobs.decode_swap_logs(spark, folder).collect()
    assert_same_rows(got, list(want.values()), "decode_swap_logs")


def test_liquidity_brute_force(spark):
    folder = data_dir("sf0.01")
    want = {}
    for r in selected(folder, MODIFY_LIQUIDITY_TOPIC):
        data = r["data"]
        if len(r["topics"]) != 3 or len(data) != 128 or abs(signed(data[64:96])) >= 10**38:
            continue
        want.setdefault((r["tx_hash"], r["log_index"]), (
            r["block_time"], r["block_number"], r["tx_hash"].hex(), r["log_index"],
            r["topics"][1].hex(), r["topics"][2][12:].hex(), signed(data[:32]),
            signed(data[32:64]), signed(data[64:96]), data[96:128].hex()))
    got = jobs.decode_liquidity_events(spark, folder).collect()
    assert_same_rows(got, list(want.values()), "decode_liquidity_events")
    daily = defaultdict(lambda: [0, 0, 0, 0])
    for v in want.values():
        d = daily[(v[4], v[0].date())]
        d[0] += 1
        d[1] += v[8] > 0
        d[2] += v[8] < 0
        d[3] += v[8]
    expect = [(k[0], k[1], *v) for k, v in daily.items()]
    assert_same_rows(jobs.pool_liquidity_daily(spark, folder).collect(), expect, "liquidity daily")


ID = re.compile(r"^(0[xX]|\\[xX])?([0-9a-fA-F]*)$")


def parse_id(text, width):
    if not isinstance(text, str):
        return None
    m = ID.match(text.strip())
    if not m or len(m.group(2)) != 2 * width:
        return None
    return m.group(2).lower()


def test_ingest_responses_brute_force(spark):
    import datetime as dt
    folder = data_dir("sf0.01")
    best = {}
    for resp in rows(folder, "swap_responses"):
        if resp["http_status"] != 200 or resp["body"] is None:
            continue
        try:
            body = json.loads(resp["body"])
        except ValueError:
            continue
        if not isinstance(body, dict) or "errors" in body:
            continue
        swaps = (body.get("data") or {}).get("raw_swaps")
        if not isinstance(swaps, list):
            continue
        for e in swaps:
            ids = {k: parse_id(e.get(k), w) for k, w in (("tx_hash", 32), ("pool_address", 32),
                                                         ("token0", 20), ("token1", 20), ("sender", 20))}
            amounts = []
            for k in ("amount0", "amount1"):
                v = e.get(k)
                text = str(v).strip() if isinstance(v, (int, str)) and not isinstance(v, bool) else ""
                amounts.append(int(text) if re.fullmatch(r"[+-]?[0-9]{1,38}", text) else None)
            try:
                bt = dt.datetime.fromisoformat(e.get("block_time"))
            except (TypeError, ValueError):
                bt = None
            li = e.get("log_index")
            if None in ids.values() or None in amounts or bt is None or not isinstance(li, int):
                continue
            key = (ids["tx_hash"], li)
            rank = (resp["fetched_at"], resp["response_id"])
            row = (bt, ids["tx_hash"], li, ids["pool_address"], ids["token0"], ids["token1"],
                   amounts[0], amounts[1], ids["sender"])
            if key not in best or rank < best[key][0]:
                best[key] = (rank, row)
    got = jobs.ingest_swap_responses(spark, folder).collect()
    assert_same_rows(got, [v[1] for v in best.values()], "ingest")


def test_snapshot_matches_rules(spark):
    folder = data_dir("sf0.01")
    snap = {(r.tx_hash, r.log_index): r for r in jobs.snapshot_facts(spark, folder).collect()}
    sched = {(r.tx_hash, r.log_index): r for r in jobs.swap_facts(spark, folder).collect()}
    assert snap.keys() == sched.keys()
    receipts = {r["tx_hash"].hex(): r["gas_used"] for r in rows(folder, "receipts")}
    sheet = {r.address: r for r in jobs.load_label_sheet(spark, folder).collect()}
    for k, r in snap.items():
        assert r.hop_index == sched[k].hop_index
        assert r.gas_used == receipts.get(r.tx_hash, 0)
        assert r.price0_usd == STATIC_PRICES.get(r.token0, 0.0)
        assert r.price1_usd == STATIC_PRICES.get(r.token1, 0.0)
        lab = sheet.get(r.trader)
        assert r.flow_source == ((lab.flow_source if lab else None) or "Other")
        assert r.is_contract == bool(lab.is_contract) if lab else r.is_contract is False
    diff = {r.column_name: r for r in jobs.compare_enrichment_paths(spark, folder).collect()}
    assert diff["hop_index"].differing == 0 and diff["hop_index"].facts == len(snap)


def test_approximate_queries_within_bounds(spark):
    folder = data_dir("sf0.1")
    raw = rows(folder, "raw_swaps")
    keys = {}
    for r in raw:
        keys.setdefault((r["tx_hash"], r["log_index"]), r)
    exact = defaultdict(set)
    for r in raw:
        exact[(r["pool_address"].hex(), r["block_time"].date())].add(r["sender"])
    for r in jobs.approx_distinct_traders(spark, folder).collect():
        n = len(exact[(r.pool_address, r.block_date)])
        assert abs(r.traders_estimate - n) <= 0.05 * n
    n_keys = len(keys)
    per_sender = defaultdict(int)
    for r in keys.values():
        per_sender[r["sender"].hex()] += 1
    got = {r.sender: r.swaps_estimate for r in jobs.approx_top_senders(spark, folder).collect()}
    assert {s for s, c in per_sender.items() if c >= 0.01 * n_keys} <= set(got)
    assert all(per_sender[s] >= 0.009 * n_keys and abs(v - per_sender[s]) <= 0.001 * n_keys
               for s, v in got.items())
    facts = jobs.swap_facts(spark, folder).collect()
    groups = defaultdict(dict)
    for f in facts:
        if f.gas_used is not None:
            groups[f.flow_source][f.tx_hash] = f.gas_used
    for r in jobs.approx_gas_quantiles(spark, folder).collect():
        values = sorted(groups[r.flow_source].values())
        assert r.n == len(values)
        for q, v in ((0.5, r.p50_gas), (0.9, r.p90_gas)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * len(values), 1)
