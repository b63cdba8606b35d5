"""Declared schemas of stored tables, and the import of a hand-kept label file."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import data_dir
from swaplake.constants import AS_OF
from swaplake.operators.conform import conform, count_breaches, stored_tables
from swaplake.plans import jobs, refresh
from swaplake.schemas import ADDRESS_LABELS
from swaplake.sources.label_sheet import read_label_csv

OLD = dt.datetime(2026, 1, 1)


@pytest.mark.parametrize("table", list(stored_tables(AS_OF)))
def test_each_rule_is_broken_by_one_row(spark, table):
    declared = stored_tables(AS_OF)[table]
    values = {"binary": "X'01'", "string": "'text   '", "boolean": "true",
              "timestamp_ntz": "TIMESTAMP_NTZ'2026-01-01 00:00:00'"}
    good = {c.name: f"CAST({values.get(c.type, '1')} AS {c.type})" for c in declared}
    rows, expected = [good], {}
    for c in declared:
        rows.append(good | {c.name: f"CAST(NULL AS {c.type})"})
        expected[c.name] = [1, int(c.required)]
        if c.max_chars:
            # characters outside the basic plane count once, trailing spaces not at all
            rows.append(good | {c.name: f"rpad(repeat('\U0001f4a7', {c.max_chars}), {c.max_chars + 9}, ' ')"})
            rows.append(good | {c.name: f"repeat('x', {c.max_chars + 1})"})
            expected[c.name][1] += 1
    sql = " UNION ALL ".join("SELECT " + ", ".join(f"{v} AS {n}" for n, v in r.items()) for r in rows)
    judged = conform(spark.sql(sql), declared)
    counts = {r["column_name"]: [r["nulls"], r["breaches"]]
              for r in count_breaches(judged, declared, table).collect()}
    assert counts == expected
    assert judged.where("faults IS NOT NULL").count() == sum(b for _, b in expected.values())


def test_absent_column_is_filled_and_null_is_not(spark):
    declared = stored_tables(AS_OF)["tx_gas"]
    absent = conform(spark.sql("SELECT X'01' AS tx_hash, 'n/a' AS gas_used, 9 AS extra"), declared).first()
    assert (absent["created_at"], absent["gas_price"], absent["faults"]) == (AS_OF, None, {"gas_used": "type"})
    given = conform(spark.sql("SELECT X'01' AS tx_hash, 5 AS gas_used, NULL AS created_at"), declared).first()
    assert (given["created_at"], given["faults"]) == (None, None)
    empty = count_breaches(conform(spark.sql("SELECT 1 AS gas_used WHERE false"), declared), declared, "t")
    assert [tuple(r)[2:] for r in empty.collect()] == [(0, 0)] * 4


def test_conform_stores_covers_every_declared_column(spark):
    rows = jobs.conform_stores(spark, data_dir("sf0.001")).collect()
    assert [(r["table_name"], r["column_name"]) for r in rows] == [
        (t, c.name) for t, declared in stored_tables(AS_OF).items() for c in declared]


def hexed(n: int) -> str:
    return f"{n:040x}"


# A label file made up for this test.
LABEL_FILE = f'''address,label,flow_source,is_contract
{hexed(1)},"  a, ""b""
second line ",Other,TRUE
0x{hexed(2)},"",aggregator,false
{hexed(3)},kept,,yes
{hexed(4)},  kept  ,EOA,FALSE
{hexed(5)},{"x" * 256},EOA,TRUE
{hexed(6)},one,EOA,TRUE
0X{hexed(6)},two,EOA,TRUE
n/a,,,
'''


def test_label_file_adds_only_absent_addresses(spark, scratch):
    with open(f"{scratch}/labels.csv", "w", newline="") as out:
        out.write(LABEL_FILE)
    stored = [(bytes.fromhex(hexed(2)), "", "aggregator", False, OLD, OLD),
              (bytes.fromhex(hexed(3)), "kept", "Other", None, OLD, None),
              (bytes.fromhex(hexed(9)), "other", None, None, None, None)]
    store = refresh.label_store(spark, f"{scratch}/labels")
    store.append(spark.createDataFrame(stored, ADDRESS_LABELS))
    sheet = read_label_csv(spark, f"{scratch}/labels.csv")
    report = refresh.import_labels(store, sheet, f"{scratch}/rejects", AS_OF)
    got = {int(r["address"].hex(), 16): tuple(r)[1:] for r in report.collect()}
    assert got == {1: ("added", '  a, "b"\nsecond line ', "Other", True), 2: ("same", None, "aggregator", False),
                   3: ("differs", "kept", None, None), 4: ("added", "  kept  ", "EOA", False)}
    after = {int(r["address"].hex(), 16): tuple(r)[1:] for r in store.read().collect()}
    assert after == {int(a.hex(), 16): tuple(v) for a, *v in stored} | {
        1: ('  a, "b"\nsecond line ', "Other", True, AS_OF, AS_OF), 4: ("  kept  ", "EOA", False, AS_OF, AS_OF)}
    reasons = [r["reject_reason"] for r in spark.read.parquet(f"{scratch}/rejects").collect()]
    assert sorted(reasons) == ["invalid_address", "overlong_text", "repeated_address", "repeated_address"]
    again = refresh.import_labels(store, sheet, f"{scratch}/rejects2", AS_OF)
    assert sorted(r["outcome"] for r in again.collect()) == ["differs", "same", "same", "same"]
    assert store.read().count() == len(after)
