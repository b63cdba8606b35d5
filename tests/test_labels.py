"""Label upkeep: the label file, pending checks, classification and merge."""

from __future__ import annotations

import datetime as dt

from swaplake.operators import contracts
from swaplake.schemas import ACCOUNT_CODE, ADDRESS_LABELS, LABEL_SHEET
from swaplake.sources.label_sheet import parse_label_sheet

AS_OF = dt.datetime(2026, 7, 30)
OLD = dt.datetime(2026, 1, 1)


def addr(n: int) -> bytes:
    return bytes([n]) * 20


def test_label_sheet_forms_and_repeats(spark):
    a = "ab" * 20
    rows = [
        (f" 0x{a.upper()} ", "one", " Other ", "FALSE "),
        ("cd" * 20, "two", "", "yes"),
        ("\\x" + "ef" * 20, "three", "aggregator", "true"),
        ("0X" + "12" * 20, "dup a", "EOA", "TRUE"),
        ("12" * 20, "dup b", "EOA", "FALSE"),
        ("n/a", "bad", "Other", "TRUE"),
        ("0x1234", "short", "Other", "TRUE"),
    ]
    labels, rejects = parse_label_sheet(spark.createDataFrame(rows, LABEL_SHEET))
    got = {r["address"].hex(): (r["label"], r["flow_source"], r["is_contract"]) for r in labels.collect()}
    assert got == {a: ("one", "Other", False), "cd" * 20: ("two", None, None),
                   "ef" * 20: ("three", "aggregator", True)}
    reasons = sorted(r["reject_reason"] for r in rejects.collect())
    assert reasons == ["invalid_address", "invalid_address", "repeated_address", "repeated_address"]


def test_pending_addresses_flags(spark):
    swaps = spark.createDataFrame([(addr(i),) for i in (1, 2, 3, 4, 4)], "sender binary")
    labels = spark.createDataFrame([
        (addr(2), None, "Other", False, OLD, OLD),
        (addr(3), None, "Aggregator", True, OLD, OLD),
        (addr(4), None, None, None, OLD, OLD)], ADDRESS_LABELS)
    got = {r["address"][0]: r["labelled"] for r in contracts.pending_addresses(swaps, labels).collect()}
    assert got == {1: False, 2: True}


def test_classify_by_code_length(spark):
    code = spark.createDataFrame([(addr(1), b""), (addr(2), b"\x60\x00"), (addr(3), b"\x60\x80\x60")],
                                 ACCOUNT_CODE)
    got = [(r["code_bytes"], r["is_contract"], r["flow_source"])
           for r in contracts.classify_contracts(code).orderBy("address").collect()]
    assert got == [(0, False, "EOA"), (2, False, "EOA"), (3, True, "Contract")]


def test_merge_truth_table(spark):
    labels = spark.createDataFrame([
        (addr(1), "keep", "Other", False, OLD, OLD),        # checked, not a contract
        (addr(2), "kept", None, False, OLD, OLD),           # checked, NULL source
        (addr(3), "router", "Aggregator", False, OLD, OLD),  # checked, has code
        (addr(4), "alone", "EOA", False, OLD, OLD),         # not checked
    ], ADDRESS_LABELS)
    checks = spark.createDataFrame([(addr(1), False), (addr(2), False), (addr(3), True),
                                    (addr(5), True), (addr(6), False)],
                                   "address binary, is_contract boolean")
    merged = {r["address"][0]: r for r in contracts.merge_labels(labels, checks, AS_OF).collect()}
    assert (merged[1]["flow_source"], merged[1]["is_contract"], merged[1]["label"]) == ("Other", False, "keep")
    assert merged[2]["flow_source"] == "EOA"
    assert (merged[3]["flow_source"], merged[3]["is_contract"], merged[3]["label"]) == ("Contract", True, "router")
    assert merged[3]["created_at"] == OLD and merged[3]["updated_at"] == AS_OF
    assert merged[4]["updated_at"] == OLD and not merged[4]["_changed"]
    assert (merged[5]["flow_source"], merged[5]["label"], merged[5]["created_at"]) == ("Contract", None, AS_OF)
    assert merged[6]["flow_source"] == "EOA" and merged[6]["is_contract"] is False
    assert sorted(k for k, r in merged.items() if r["_changed"]) == [2, 3, 5, 6]


def test_seed_labels_once(spark):
    labels = spark.createDataFrame([(addr(1), "curated", "Other", False, OLD, OLD)], ADDRESS_LABELS)
    seeds = spark.createDataFrame([(addr(1), "Seed", "Aggregator", True), (addr(2), "Seed", "Aggregator", True),
                                   (addr(2), "Seed", "Aggregator", True)],
                                  "address binary, label string, flow_source string, is_contract boolean")
    fresh = contracts.seed_labels(labels, seeds, AS_OF).collect()
    assert [(r["address"][0], r["created_at"]) for r in fresh] == [(2, AS_OF)]
