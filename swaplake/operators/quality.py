"""Data-quality checks. Each check is a distributed aggregate returning one
small row; only the report rows are ever collected."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from swaplake.constants import FACT_COLUMNS, FRESHNESS_HOURS, TARGET_POOLS
from swaplake.functions.time import age_hours
from swaplake.operators.landed import KEY, side_by_side, swaps_per_pool
from swaplake.operators.reports import enrichment_rates, hop_mismatches


def _verdict(ok: F.Column, warn: F.Column | None = None):
    status = F.when(~ok, F.lit("fail"))
    if warn is not None:
        status = status.when(warn, F.lit("warn"))
    return status.otherwise(F.lit("ok")), ok


def check_counts(raw_swaps: DataFrame, facts: DataFrame) -> DataFrame:
    raw = raw_swaps.agg(F.count_distinct(*KEY).alias("raw_swaps"))
    fct = facts.agg(F.count(F.lit(1)).alias("facts"))
    both = side_by_side(raw, fct)
    ok = (F.col("raw_swaps") > 0) & (F.col("facts") > 0)
    status, passed = _verdict(ok, F.col("facts") < F.col("raw_swaps"))
    return both.select(F.lit("counts").alias("check"), status.alias("status"),
                       passed.alias("passed"), "raw_swaps", "facts")


def check_freshness(raw_swaps: DataFrame, as_of: dt.datetime,
                    max_hours: float = FRESHNESS_HOURS) -> DataFrame:
    latest = raw_swaps.agg(F.max("block_time").alias("_latest"))
    age = age_hours(F.col("_latest"), as_of)
    ok = F.coalesce(age <= F.lit(max_hours), F.lit(False))
    status, passed = _verdict(ok)
    return latest.select(F.lit("freshness").alias("check"), status.alias("status"),
                         passed.alias("passed"), age.alias("age_hours"))


def check_pool_coverage(raw_swaps: DataFrame, pool_ids: Iterable[str] = TARGET_POOLS) -> DataFrame:
    per_pool = swaps_per_pool(raw_swaps, pool_ids)
    agg = per_pool.agg(F.count_if(F.col("swaps") > 0).alias("covered"),
                       F.count_if(F.col("swaps") == 0).alias("missing"))
    status, passed = _verdict(F.col("missing") == 0)
    return agg.select(F.lit("pool_coverage").alias("check"), status.alias("status"),
                      passed.alias("passed"), "covered", "missing")


def check_enrichment(facts: DataFrame) -> DataFrame:
    rates = enrichment_rates(facts)
    status, passed = _verdict(F.col("total") > 0)
    return rates.select(F.lit("enrichment").alias("check"), status.alias("status"),
                        passed.alias("passed"), "total", "pct_price0", "pct_price1", "pct_gas")


def check_hop_indices(facts: DataFrame) -> DataFrame:
    agg = hop_mismatches(facts)
    status, passed = _verdict(F.col("mismatches") == 0)
    return agg.select(F.lit("hop_indices").alias("check"), status.alias("status"),
                      passed.alias("passed"), "multi_hop_txs", "mismatches")


def check_export(spark: SparkSession, export_dir: str | None) -> DataFrame:
    """The day's export exists, parses with a header and holds the fifteen
    fact column names (order, extra columns and zero rows accepted)."""
    from swaplake.sources.export import read_records

    schema = "check string, status string, passed boolean, row_count bigint, missing bigint"
    header, records = [], None
    if export_dir is not None:
        try:
            header, records = read_records(spark, export_dir)
        except Exception:
            header = []
    if not header:
        return spark.createDataFrame([("export", "fail", False, None, None)], schema)
    missing = len(set(FACT_COLUMNS) - set(header))
    row_count = records.count()
    ok = missing == 0
    return spark.createDataFrame(
        [("export", "ok" if ok else "fail", ok, row_count, missing)], schema)


REPORT_SCHEMA = T.StructType([
    T.StructField("check", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("passed", T.BooleanType()), T.StructField("detail", T.StringType()),
])


def _detail(df: DataFrame) -> DataFrame:
    extra = [c for c in df.columns if c not in ("check", "status", "passed")]
    detail = F.concat_ws(", ", *[F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"),
                                                                   F.lit("NULL"))) for c in extra])
    return df.select("check", "status", "passed", detail.alias("detail"))


def validation_report(spark: SparkSession, checks: dict[str, Callable[[], DataFrame]]) -> DataFrame:
    """Run the checks, count an error as a failure, and add an overall row
    that passes only when every check passes."""
    rows = []
    for name, run in checks.items():
        try:
            r = _detail(run()).first()
            rows.append((name, r["status"], bool(r["passed"]), r["detail"]))
        except Exception as exc:
            rows.append((name, "fail", False, f"error: {type(exc).__name__}: {exc}"))
    passed = sum(1 for r in rows if r[2])
    ok = passed == len(rows)
    rows.append(("overall", "ok" if ok else "fail", ok, f"{passed} of {len(rows)} checks passed"))
    return spark.createDataFrame(rows, REPORT_SCHEMA)
