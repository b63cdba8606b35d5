"""Recorded replies of a chain node and of the query API."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from swaplake.plans import jobs
from swaplake.schemas import API_REPLIES, NODE_REPLIES
from swaplake.sources.node_replies import RECEIPT_CALL, TRANSACTION_CALL, lookup_outcomes
from swaplake.sources.paged_replies import good_pages, page_runs, pages_to_land


def answer(**result) -> str:
    return json.dumps({"jsonrpc": "2.0", "id": 1, "result": result or None})


GAS, PRICE = answer(gasUsed="0x1D4c0"), answer(gasPrice="0xa")

# Replies made up for this test: (status, body) per attempt of the receipt call, then of
# the transaction call, and the outcome they give.
LOOKUPS = {
    "answered at once": ([(200, GAS)], [(200, PRICE)], ("found", 120000, 10, 2, None)),
    "answered at last": ([(None, None), (502, "<html>"), (200, GAS)], [(200, PRICE)], ("found", 120000, 10, 4, None)),
    "failed after its answer": ([(200, GAS), (429, "")], [(200, PRICE)], ("found", 120000, 10, 3, None)),
    "denied before its answer": ([(200, answer()), (200, GAS)], [(200, PRICE)], ("found", 120000, 10, 3, None)),
    "no price": ([(200, GAS)], [(200, answer(hash="0x1"))], ("found", 120000, None, 2, None)),
    "unknown": ([(None, None), (200, answer())], [(None, None)], ("unknown", None, None, 3, "timeout")),
    "half answered": ([(200, GAS)], [(200, '{"result": {"gasPr')], ("retry", None, None, 2, "unreadable")),
    "refused": ([(200, '{"id": 1, "error": {"code": 5}}')], [(200, PRICE)], ("retry", None, None, 2, "error")),
    "receipt without gas": ([(200, answer(status="0x1"))], [(200, PRICE)], ("retry", None, None, 2, "no gas")),
    "too large": ([(200, answer(gasUsed="0x8000000000000000"))], [(200, PRICE)], ("retry", None, None, 2, "no gas")),
    "never asked": ([], [], ("retry", None, None, 0, None)),
}


def test_each_lookup_has_one_outcome(spark):
    rows = [(name.encode(), call, i + 1, *reply) for name, (receipts, txs, _) in LOOKUPS.items()
            for call, replies in ((RECEIPT_CALL, receipts), (TRANSACTION_CALL, txs))
            for i, reply in enumerate(replies)]
    rows.append((b"never asked", "eth_call", 1, 200, GAS))
    pending = spark.createDataFrame([(n.encode(),) for n in LOOKUPS], "tx_hash binary")
    got = {bytes(r[0]).decode(): tuple(r)[1:]
           for r in lookup_outcomes(pending, spark.createDataFrame(rows, NODE_REPLIES)).collect()}
    assert got == {name: expected for name, (_, _, expected) in LOOKUPS.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_gas_of_found_lookups_agrees_with_receipts(spark, scale):
    folder = data_dir(scale)

    def column(name, *columns):
        return pq.read_table(f"{folder}/{name}.parquet", columns=list(columns)).to_pylist()

    receipts = {r["tx_hash"].hex(): (r["gas_used"], r["gas_price"])
                for r in column("receipts", "tx_hash", "gas_used", "gas_price")}
    pending = ({r["tx_hash"].hex() for r in column("raw_swaps", "tx_hash")}
               - {r["tx_hash"].hex() for r in column("tx_gas", "tx_hash")})
    rows = jobs.fetch_receipts_live(spark, folder).collect()
    assert {r["tx_hash"] for r in rows} == pending and len(rows) == len(pending)
    found = [r for r in rows if r["outcome"] == "found"]
    both = [r for r in found if r["tx_hash"] in receipts]
    assert both
    for r in both:
        gas_used, gas_price = receipts[r["tx_hash"]]
        assert gas_used == r["gas_used"] and gas_price in (None, r["gas_price"])


# Pages made up for this test: swaps per good page, and (complete, pages, swaps, first missing).
REQUESTS = {
    "one short page": ({0: 1}, (True, 1, 1, None)),
    "ends with an empty page": ({0: 2, 1: 2, 2: 0}, (True, 3, 4, None)),
    "a page left over": ({0: 2, 1: 1, 2: 1}, (True, 2, 3, None)),
    "a gap": ({0: 2, 2: 1}, (False, 1, 2, 1)),
    "no first page": ({1: 1}, (False, 0, 0, 0)),
    "no end": ({0: 2, 1: 2}, (False, 2, 4, 2)),
    "no reply": ({}, (False, 0, 0, 0)),
}


def swaps_body(request: int, page: int, n: int) -> str:
    return json.dumps({"data": {"raw_swaps": [{"log_index": f"{request}/{page}/{i}"} for i in range(n)]}})


def test_only_unbroken_runs_of_pages_land(spark):
    rows = []
    for r, (pages, _) in enumerate(REQUESTS.values()):
        for page, n in pages.items():
            rows += [(r, page, 1, None, 502, "bad gateway"), (r, page, 2, None, 200, swaps_body(r, page, n)),
                     (r, page, 3, None, 200, swaps_body(r, page, 9))]  # fetched again after a good reply
        rows.append((r, max(pages, default=-1) + 1, 1, None, 200, '{"errors": []}'))
    requests = spark.createDataFrame([(r,) for r in range(len(REQUESTS))], "request_id bigint")
    pages = good_pages(spark.createDataFrame(rows, API_REPLIES))
    runs = page_runs(requests, pages, 2)
    got = [tuple(r)[1:] for r in runs.orderBy("request_id").collect()]
    assert got == [expected for _, expected in REQUESTS.values()]
    landed = pages_to_land(runs, pages).collect()
    assert sorted((r["request_id"], r["page"]) for r in landed) == [
        (0, 0), (1, 0), (1, 1), (1, 2), (2, 0), (2, 1)]


def test_pull_lands_the_swaps_of_complete_requests(spark):
    runs = jobs.pull_swaps_api(spark, data_dir("sf0.01")).collect()
    assert {r["complete"] for r in runs} == {True, False}
    assert all((r["first_missing_page"] is None) == r["complete"] for r in runs)
