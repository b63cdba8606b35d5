"""Comparison helpers for query results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("raw_swaps", "tx_gas", "receipts", "address_labels", "label_sheet", "account_code",
          "token_prices", "pools", "tokens", "swap_logs", "swap_responses")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(value):
    if value is None:
        return None
    if isinstance(value, Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (tuple, list)):
        return tuple(norm(v) for v in value)
    return value


def _key(row: tuple) -> str:
    return repr(tuple(None if isinstance(v, float) else v for v in row))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)) or isinstance(b, float) and \
            isinstance(a, (int, float)):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def norm_rows(rows) -> list[tuple]:
    out = [tuple(norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: (_key(r), repr(r)))


def assert_same_rows(actual, expected, label=""):
    a, b = norm_rows(actual), norm_rows(expected)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    if len(a) != len(b) or bad:
        raise AssertionError(f"{label}: {len(a)} rows vs {len(b)} expected; first differences "
                             f"{bad[:3]}")
