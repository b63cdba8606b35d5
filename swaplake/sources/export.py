"""Dated CSV exports of the fact table and reading them back.

An export is a folder named by the run date (``yyyyMMdd``) under an export
root. The rows are globally sorted (range-partitioned ``orderBy``), so the
part files, taken in name order, hold the lines in the export's total order;
each part starts with the header line. Writing many ordered parts instead of
one file keeps the export parallel at any size. A rerun for the same date
replaces the folder.

Every column is formatted as text before writing, so the file shows bare
lower-case hex ids, ``yyyy-MM-dd HH:mm:ss`` times, plain decimals and
``t``/``f`` flags rather than Spark's default renderings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from swaplake.constants import FACT_COLUMNS
from swaplake.functions.hex import from_hex, to_hex
from swaplake.functions.time import run_stamp

CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
# An empty field is NULL and a quoted empty field is empty text. The reader tells
# them apart only if NULL has a mark of its own, which no text holds. Text may
# hold line breaks, so files are read by record; an export has many files.
READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\0", "emptyValue": "", "multiLine": "true"}
ID_WIDTHS = {"tx_hash": 32, "pool_address": 32, "token0": 20, "token1": 20, "trader": 20}


def export_path(export_root: str, as_of: dt.date | dt.datetime) -> str:
    return f"{export_root.rstrip('/')}/{run_stamp(as_of)}"


def export_order(facts: DataFrame) -> DataFrame:
    """Total order of the export: newest first, then hash, then log index."""
    return facts.orderBy(F.desc("block_time"), F.asc("tx_hash"), F.asc("log_index"))


def format_fact_text(facts: DataFrame, flags: tuple[str, str] = ("t", "f")) -> DataFrame:
    """The fifteen fact columns as export text."""
    def text(name: str) -> Column:
        c = F.col(name)
        if name in ID_WIDTHS:
            return to_hex(c)
        if name == "block_time":
            return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        if name == "is_contract":
            return F.when(c, F.lit(flags[0])).when(~c, F.lit(flags[1]))
        return c.cast("string")
    return facts.select(*[text(n).alias(n) for n in FACT_COLUMNS])


def ensure_export_columns(df: DataFrame) -> DataFrame:
    """The fifteen export columns in order; an absent column is added as 0
    (hop_index, gas_used) or empty text (any other)."""
    present = set(df.columns)
    cols = []
    for name in FACT_COLUMNS:
        if name in present:
            cols.append(F.col(name))
        elif name in ("hop_index", "gas_used"):
            cols.append(F.lit(0).alias(name))
        else:
            cols.append(F.lit("").alias(name))
    return df.select(*cols)


def write_export(facts: DataFrame, export_root: str, as_of: dt.date | dt.datetime,
                 single_file: bool = False) -> str:
    """Write all facts as the dated export; returns its folder."""
    path = export_path(export_root, as_of)
    ordered = export_order(facts)
    text = format_fact_text(ordered)
    if single_file:
        text = text.coalesce(1)
    text.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def read_records(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """(header names, data records) of an export folder; the records have text
    columns c0, c1, ... and ``malformed``, the text of a record with too many or
    too few fields. Without a header there are no names."""
    names = spark.read.options(**READ_OPTIONS).csv(path).columns
    schema = ", ".join([f"c{i} string" for i in range(len(names))] + ["malformed string"])
    return names, (spark.read.schema(schema).options(**READ_OPTIONS)
                   .option("columnNameOfCorruptRecord", "malformed").csv(path))


def read_export(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(facts, rejects) from an export folder. Columns are found by header
    name; extra columns are ignored and a missing fact column is an error.
    A record whose fields do not all parse goes to rejects with its text."""
    names, records = read_records(spark, path)
    if not names:
        raise ValueError(f"export at {path} has no header")
    missing = [c for c in FACT_COLUMNS if c not in names]
    if missing:
        raise ValueError(f"export at {path} lacks columns {missing}")
    line = F.coalesce("malformed", F.to_csv(F.struct(*[f"c{i}" for i in range(len(names))]),
                                            CSV_OPTIONS))
    raw = {n: F.col(f"c{names.index(n)}") for n in FACT_COLUMNS}

    def blank(c: Column) -> Column:
        return c.isNull() | (c == "")

    parsed: dict[str, Column] = {}
    for n, c in raw.items():
        if n in ID_WIDTHS:
            parsed[n] = from_hex(c, ID_WIDTHS[n])
        elif n == "block_time":
            parsed[n] = F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
        elif n in ("log_index", "hop_index"):
            parsed[n] = F.when(c.rlike(r"^-?[0-9]{1,10}$"), c.try_cast("int"))
        elif n == "gas_used":
            parsed[n] = F.when(c.rlike(r"^-?[0-9]{1,19}$"), c.try_cast("long"))
        elif n in ("amount0", "amount1"):
            parsed[n] = F.when(c.rlike(r"^-?[0-9]{1,38}$"), c.try_cast("decimal(38,0)"))
        elif n in ("price0_usd", "price1_usd"):
            parsed[n] = F.when(c.rlike(r"^-?[0-9]{1,12}(\.[0-9]{1,8})?$"),
                               c.try_cast("decimal(20,8)"))
        elif n == "is_contract":
            parsed[n] = F.when(c == "t", F.lit(True)).when(c == "f", F.lit(False))
        else:
            parsed[n] = c
    required = ("block_time", "tx_hash", "log_index", "pool_address", "token0", "token1",
                "amount0", "amount1", "trader")
    reason = F.when(F.col("malformed").isNotNull(), F.lit("fields"))
    for n in FACT_COLUMNS:
        nullable_ok = n not in required
        bad = (parsed[n].isNull() & ~blank(raw[n])) if n != "flow_source" else F.lit(False)
        if not nullable_ok:
            bad = bad | parsed[n].isNull()
        reason = reason.when(bad, F.lit(n))
    typed = records.select(line.alias("line"), *[parsed[n].alias(n) for n in FACT_COLUMNS],
                          reason.alias("reject_reason"))
    facts = typed.where(F.col("reject_reason").isNull()).select(*FACT_COLUMNS)
    rejects = typed.where(F.col("reject_reason").isNotNull()).select(
        "line", "reject_reason")
    return facts, rejects


EXPORT_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in FACT_COLUMNS])


def read_export_text(spark: SparkSession, path: str) -> DataFrame:
    """Data records of an export as text fields (an empty field as NULL), in
    the order of the export."""
    records = spark.read.schema(EXPORT_TEXT_SCHEMA).options(**READ_OPTIONS).csv(path)
    return records.orderBy(F.desc("block_time"), "tx_hash", F.col("log_index").cast("int"))
