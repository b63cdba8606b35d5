"""Declared columns of stored tables, and what breaks them.

Each table's schema is plain data: its columns with their type, whether NULL
is allowed, the longest text and a default. ``conform`` compiles it to column
expressions, so a row is judged by all rules in one pass, inside generated
code. A column that the input lacks is filled with its default; a NULL in a
column that exists stays NULL.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swaplake.functions.time import ts_literal


class Declared(NamedTuple):
    """One declared column."""
    name: str
    type: str
    required: bool = False
    max_chars: int | None = None
    default: object = None


def stored_tables(created_at: dt.datetime) -> dict[str, list[Declared]]:
    """The gas, label and fact tables; a table without creation times gets ``created_at``."""
    audit = Declared("created_at", "timestamp_ntz", default=created_at)
    return {
        "tx_gas": [
            Declared("tx_hash", "binary", required=True), Declared("gas_used", "bigint", required=True),
            Declared("gas_price", "bigint"), audit],
        "address_labels": [
            Declared("address", "binary", required=True), Declared("label", "string", max_chars=255),
            Declared("flow_source", "string", max_chars=100), Declared("is_contract", "boolean"),
            audit, Declared("updated_at", "timestamp_ntz")],
        "facts": [
            Declared("block_time", "timestamp_ntz", required=True),
            Declared("tx_hash", "binary", required=True), Declared("log_index", "int", required=True),
            Declared("pool_address", "binary", required=True),
            Declared("token0", "binary", required=True), Declared("token1", "binary", required=True),
            Declared("amount0", "decimal(38,0)", required=True),
            Declared("amount1", "decimal(38,0)", required=True),
            Declared("price0_usd", "decimal(20,8)"), Declared("price1_usd", "decimal(20,8)"),
            Declared("trader", "binary", required=True), Declared("is_contract", "boolean"),
            Declared("flow_source", "string", max_chars=100), Declared("hop_index", "int"),
            Declared("gas_used", "bigint"), audit],
    }


def _literal(value) -> Column:
    return ts_literal(value) if isinstance(value, dt.datetime) else F.lit(value)


def _breach(column: Declared, present: bool) -> Column:
    """What is wrong with the column's value, else NULL."""
    value, filled = F.col(f"_in.{column.name}"), F.col(column.name)
    out = F.when(F.lit(present) & value.isNotNull() & filled.isNull(), F.lit("type"))
    if column.required:
        out = out.when(filled.isNull(), F.lit("null"))
    if column.max_chars is not None:
        # counted in characters, without the spaces that fill a fixed-width field
        out = out.when(F.length(F.rtrim(filled)) > column.max_chars, F.lit("length"))
    return out


def conform(rows: DataFrame, declared: Sequence[Declared]) -> DataFrame:
    """The declared columns of ``rows`` and ``faults``: NULL for an accepted row,
    else a map from each broken column to 'null', 'length' or 'type'."""
    given = set(rows.columns)
    filled = rows.select(
        F.struct(*[(F.col(f"`{c.name}`") if c.name in given else F.lit(None)).alias(c.name)
                   for c in declared]).alias("_in"),
        *[(F.col(f"`{c.name}`").try_cast(c.type) if c.name in given
           else _literal(c.default).cast(c.type)).alias(c.name) for c in declared])
    pairs = [part for c in declared for part in (F.lit(c.name), _breach(c, c.name in given))]
    faults = F.map_filter(F.create_map(*pairs), lambda _, fault: fault.isNotNull())
    return filled.select(*[c.name for c in declared], F.when(F.size(faults) > 0, faults).alias("faults"))


def count_breaches(conformed: DataFrame, declared: Sequence[Declared], table_name: str) -> DataFrame:
    """Per declared column, its NULLs and rule breaches among all rows of a
    ``conform`` result, counted in one aggregation."""
    counts = [F.struct(F.lit(c.name).alias("column_name"),
                       F.count_if(F.col(c.name).isNull()).alias("nulls"),
                       F.count_if(F.map_contains_key("faults", c.name)).alias("breaches"))
              for c in declared]
    return (conformed.agg(F.array(*counts).alias("_counts")).select(F.inline("_counts"))
            .select(F.lit(table_name).alias("table_name"), "*"))
