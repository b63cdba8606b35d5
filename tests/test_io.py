"""CSV exports, reading them back, API responses and the checks on small
hand-made inputs."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from conftest import data_dir
from helpers import assert_same_rows
from swaplake.constants import FACT_COLUMNS
from swaplake.operators import quality
from swaplake.plans import jobs
from swaplake.schemas import RAW_SWAPS, SWAP_FACTS, SWAP_RESPONSES
from swaplake.sources import export as export_io
from swaplake.sources.responses import first_delivery, parse_responses, type_elements
from swaplake.sources.tables import Tables

AS_OF = dt.datetime(2026, 7, 30)


def test_export_round_trip_and_format(spark, scratch):
    t = Tables(spark, data_dir("sf0.01"))
    facts = jobs.facts_of(t)
    path = export_io.write_export(facts, f"{scratch}/exports", AS_OF)
    assert path.endswith("/20260730")
    back, rejects = export_io.read_export(spark, path)
    assert rejects.count() == 0
    assert_same_rows(back.collect(), facts.collect(), "round trip")
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    lines = []
    for p in parts:
        with open(f"{path}/{p}") as fh:
            rows = fh.read().splitlines()
        assert rows[0] == ",".join(FACT_COLUMNS)
        lines += rows[1:]
    first = lines[0].split(",")
    assert len(first[1]) == 64 and first[1] == first[1].lower() and not first[1].startswith("0x")
    assert first[11] in ("t", "f") and "E" not in first[8]
    keys = [(ln.split(",")[0], ln.split(",")[1], int(ln.split(",")[2])) for ln in lines]
    assert keys == sorted(keys, key=lambda k: (-dt.datetime.fromisoformat(k[0]).timestamp(), k[1], k[2]))


def test_export_keeps_empty_and_multi_line_text(spark, scratch):
    facts = jobs.facts_of(Tables(spark, data_dir("sf0.001")))
    # Made-up flow sources: empty, over two lines, with quotes and commas, missing.
    texts = F.array(F.lit(""), F.lit("two\nlines"), F.lit('a "b", c'), F.lit(None), F.lit(" x "))
    facts = facts.withColumn("flow_source", texts[F.pmod(F.hash("tx_hash", "log_index"), F.lit(5))])
    path = export_io.write_export(facts, f"{scratch}/exports", AS_OF)
    back, rejects = export_io.read_export(spark, path)
    assert rejects.count() == 0
    assert_same_rows(back.collect(), facts.collect(), "round trip")
    rows = export_io.read_export_text(spark, path).collect()
    want = sorted(facts.collect(), key=lambda r: (-r["block_time"].timestamp(), r["tx_hash"], r["log_index"]))
    assert [(r["tx_hash"], r["log_index"], r["flow_source"]) for r in rows] == [
        (r["tx_hash"].hex(), str(r["log_index"]), r["flow_source"]) for r in want]


def test_read_export_rejects_bad_lines(spark, scratch):
    path = f"{scratch}/20260730"
    os.makedirs(path)
    # Made-up export lines: one good, one with a short hash, one with a fraction amount.
    good = ["2026-07-01 10:00:00", "aa" * 32, "7", "bb" * 32, "cc" * 20, "dd" * 20, "-5", "12",
            "95000.5", "0", "ee" * 20, "t", "Aggregator", "1", ""]
    short = list(good); short[1] = "aa" * 31
    frac = list(good); frac[6] = "1.5"
    extra = ["note"] + [c for c in FACT_COLUMNS]
    with open(f"{path}/part-00000.csv", "w") as fh:
        fh.write(",".join(extra) + "\n")
        for row in (good, short, frac):
            fh.write(",".join(["x"] + row) + "\n")
    facts, rejects = export_io.read_export(spark, path)
    rows = facts.collect()
    assert len(rows) == 1 and rows[0]["gas_used"] is None and rows[0]["is_contract"] is True
    assert sorted(r["reject_reason"] for r in rejects.collect()) == ["amount0", "tx_hash"]


def test_check_export_tolerates_order_and_extra_but_not_missing(spark, scratch):
    ok = f"{scratch}/ok"
    os.makedirs(ok)
    with open(f"{ok}/part-0.csv", "w") as fh:
        fh.write(",".join(["extra"] + list(reversed(FACT_COLUMNS))) + "\n")
    assert quality.check_export(spark, ok).first()["passed"] is True
    bad = f"{scratch}/bad"
    os.makedirs(bad)
    with open(f"{bad}/part-0.csv", "w") as fh:
        fh.write(",".join(FACT_COLUMNS[:-1]) + "\n")
    row = quality.check_export(spark, bad).first()
    assert (row["passed"], row["missing"]) == (False, 1)
    assert quality.check_export(spark, f"{scratch}/absent").first()["passed"] is False


def _swap(tx: str, log, **over):
    base = {"block_time": "2026-06-01T10:00:00", "tx_hash": tx, "log_index": log,
            "pool_address": "0x" + "ab" * 32, "token0": "\\x" + "01" * 20, "token1": "02" * 20,
            "amount0": "-5", "amount1": 7, "sender": "0X" + "CD" * 20}
    base.update(over)
    return base


def test_responses_quarantine_and_first_delivery(spark):
    t0 = dt.datetime(2026, 6, 1, 12)
    bodies = [
        (1, t0, 200, json.dumps({"data": {"raw_swaps": [_swap("aa" * 32, 1), _swap("bb" * 32, 2)]}})),
        (2, t0 - dt.timedelta(hours=1), 200, json.dumps({"data": {"raw_swaps": [
            _swap("aa" * 32, 1, amount0="-6"), _swap("cc" * 32, 3, amount0="1" * 39),
            _swap("dd" * 32, 4, amount1="1.5"), _swap("ee" * 32, 5, sender=None)]}})),
        (3, t0, 200, json.dumps({"errors": [{"message": "timeout"}]})),
        (4, t0, 200, '{"data": {"raw_swaps": [{"block_time": '),
        (5, t0, 502, None),
        (6, t0, 200, json.dumps({"data": {"raw_swaps": []}})),
    ]
    elements, errors = parse_responses(spark.createDataFrame(bodies, SWAP_RESPONSES))
    assert sorted(r["response_id"] for r in errors.collect()) == [3, 4, 5]
    swaps, rejects = type_elements(elements)
    assert sorted(r["reject_reason"] for r in rejects.collect()) == ["amount0", "amount1", "sender"]
    kept = {(r["tx_hash"].hex(), r["log_index"]): r["amount0"] for r in first_delivery(swaps).collect()}
    assert kept == {("aa" * 32, 1): -6, ("bb" * 32, 2): -5}


def test_counts_and_freshness_verdicts(spark):
    ten = spark.createDataFrame([(bytes([i]) * 32, i) for i in range(10)], "tx_hash binary, log_index int")
    facts8 = spark.createDataFrame([], SWAP_FACTS).unionByName(
        spark.createDataFrame([(bytes([i]) * 32,) for i in range(8)], "tx_hash binary"),
        allowMissingColumns=True)
    row = quality.check_counts(ten, facts8).first()
    assert (row["status"], row["passed"]) == ("warn", True)
    row = quality.check_counts(ten, facts8.limit(0)).first()
    assert (row["status"], row["passed"]) == ("fail", False)
    latest = dt.datetime(2026, 7, 29)
    raw = spark.createDataFrame([(latest,)], "block_time timestamp_ntz")
    assert quality.check_freshness(raw, latest + dt.timedelta(hours=24)).first()["passed"] is True
    assert quality.check_freshness(raw, latest + dt.timedelta(hours=24, seconds=1)).first()["passed"] is False
    empty = spark.createDataFrame([], RAW_SWAPS)
    assert quality.check_freshness(empty, latest).first()["passed"] is False


def test_hop_check_finds_repeats(spark):
    rows = [(b"\x01" * 32, 3, 1), (b"\x01" * 32, 9, 1), (b"\x02" * 32, 1, 1)]
    facts = spark.createDataFrame(rows, "tx_hash binary, log_index int, hop_index int")
    row = quality.check_hop_indices(facts).first()
    assert (row["multi_hop_txs"], row["mismatches"], row["passed"]) == (1, 1, False)


def test_validation_report_on_tables(spark):
    report = {r["check"]: r for r in jobs.validation_report(spark, data_dir("sf0.01")).collect()}
    assert list(report) == ["counts", "freshness", "pool_coverage", "enrichment", "hop_indices",
                            "export", "overall"]
    assert report["overall"]["passed"] == all(report[c]["passed"] for c in list(report)[:-1])
    assert report["export"]["passed"] is True
