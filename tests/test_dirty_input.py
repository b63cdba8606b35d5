"""Faulty input that must neither vanish nor spoil good rows. All rows are made up."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from swaplake.functions.hex import from_hex
from swaplake.functions.sums import exact_sum
from swaplake.operators.reports import top_traders, trader_totals
from swaplake.sources.responses import parse_responses, type_elements

SWAP = {"block_time": "2026-05-01T10:00:00+02:00", "tx_hash": "0x" + "ab" * 32, "log_index": 1,
        "pool_address": "11" * 32, "token0": "22" * 20, "token1": "33" * 20, "amount0": "5",
        "amount1": "-5", "sender": "44" * 20}


def responses(spark, *bodies: str):
    rows = [(i, dt.datetime(2026, 5, 1), 200, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(
        rows, "response_id long, fetched_at timestamp_ntz, http_status int, body string")


def test_one_bad_element_leaves_the_good_swap(spark):
    body = json.dumps({"data": {"raw_swaps": [7, SWAP, "x"]}})
    elements, errors = parse_responses(responses(spark, body))
    swaps, rejects = type_elements(elements)
    assert [r.block_time for r in swaps.collect()] == [dt.datetime(2026, 5, 1, 8)]
    assert rejects.count() == 2 and errors.count() == 0


def test_broken_bodies_and_null_errors_are_kept_apart(spark):
    good = {"data": {"raw_swaps": [SWAP]}}
    elements, errors = parse_responses(responses(
        spark, json.dumps(good) + " x", json.dumps({**good, "errors": None}), json.dumps(good)))
    assert {r.response_id: r.reason for r in errors.collect()} == {0: "unparsable", 1: "errors"}
    assert elements.count() == 1


def test_hex_text_ends_at_its_last_digit(spark):
    rows = spark.createDataFrame([("ab" * 20,), ("ab" * 20 + "\n",)], "a string")
    assert [r[0] is None for r in rows.select(from_hex("a", 20)).collect()] == [False, True]


def test_sums_may_run_over_on_the_way(spark):
    big = Decimal(9 * 10**37)
    values = [big, big, -big, Decimal(-7)]
    rows = spark.createDataFrame([(v,) for v in values], "v decimal(38,0)").coalesce(1)
    assert rows.select(exact_sum("v")).first()[0] == 9 * 10**37 - 7


def test_sum_fits_though_its_halves_do_not(spark):
    for sign in (1, -1):
        values = [sign * 5 * 10**37, sign * 6 * 10**37, -sign * (10**37 + 1)]
        rows = spark.createDataFrame([(Decimal(v),) for v in values], "v decimal(38,0)")
        assert rows.select(exact_sum("v")).first()[0] == sum(values)


def test_time_without_a_date_and_padded_numbers_are_rejected(spark):
    bad = [SWAP | {"block_time": "10:00:00"}, SWAP | {"block_time": "T10:00"},
           SWAP | {"amount0": "5\n"}, SWAP | {"log_index": "5\n"}]
    elements, _ = parse_responses(responses(spark, json.dumps({"data": {"raw_swaps": [*bad, SWAP]}})))
    swaps, rejects = type_elements(elements)
    assert swaps.count() == 1
    assert sorted(r.reject_reason for r in rejects.collect()) == [
        "amount0", "block_time", "block_time", "log_index"]


def test_trader_totals_without_broadcasts(spark):
    swaps = spark.createDataFrame(
        [(b"r", Decimal(1), Decimal(-1))] * 50 + [(b"a", Decimal(70), Decimal(0))],
        "sender binary, amount0 decimal(38,0), amount1 decimal(38,0)")
    labels = spark.createDataFrame([(b"r", True, "Router")],
                                   "address binary, is_contract boolean, flow_source string")
    found = {bytes(r.trader): (r.flow_source, r.sum_amount0, r.swaps)
             for r in trader_totals(swaps, labels).collect()}
    assert found == {b"r": ("Router", 50, 50), b"a": ("Other", 70, 1)}
    assert [bytes(r.trader) for r in top_traders(swaps, labels).collect()] == [b"a", b"r"]
