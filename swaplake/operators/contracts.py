"""Sender labels: pending contract checks, classification, merge and seeds.

The label table is a dimension keyed by address. Senders are reduced with a
distinct (partial aggregation collapses a busy router map-side) before they
meet the labels, so the joins here are between one-row-per-address frames.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from swaplake.constants import MIN_CODE_BYTES, SEED_LABELS
from swaplake.functions.hex import hex_bytes
from swaplake.functions.time import ts_literal

LABEL_COLUMNS = ("address", "label", "flow_source", "is_contract", "created_at", "updated_at")


def pending_addresses(raw_swaps: DataFrame, address_labels: DataFrame,
                      n: int | None = None) -> DataFrame:
    """Senders needing a contract check: unlabelled, or labelled with
    ``is_contract`` false. A true or NULL flag is not pending. With ``n``,
    unlabelled first, then least recently updated (NULL first), then address."""
    senders = raw_swaps.select(F.col("sender").alias("address")).distinct()
    labels = address_labels.select("address", "is_contract", "updated_at",
                                   F.lit(True).alias("_labelled"))
    joined = senders.join(labels, "address", "left")
    pending = joined.where(F.col("_labelled").isNull() | (F.col("is_contract") == F.lit(False)))
    out = pending.select("address", F.coalesce(F.col("_labelled"), F.lit(False)).alias("labelled"),
                         "updated_at")
    if n is not None:
        out = out.orderBy(F.asc("labelled"), F.col("updated_at").asc_nulls_first(),
                          F.asc("address")).limit(n)
    return out.select("address", "labelled")


def fetch_account_code(pending: DataFrame, account_code: DataFrame) -> DataFrame:
    """Code of each pending address that has a code row; others are skipped."""
    return (account_code.join(pending.select("address"), "address", "left_semi")
            .select("address", "code", F.octet_length("code").cast("int").alias("code_bytes")))


def classify_contracts(account_code: DataFrame, min_code_bytes: int = MIN_CODE_BYTES) -> DataFrame:
    """Contract when the code has at least ``min_code_bytes`` bytes."""
    size = F.octet_length("code").cast("int")
    is_contract = size >= F.lit(min_code_bytes)
    return account_code.select(
        "address", size.alias("code_bytes"), is_contract.alias("is_contract"),
        F.when(is_contract, F.lit("Contract")).otherwise(F.lit("EOA")).alias("flow_source"))


def merge_labels(address_labels: DataFrame, checks: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Merge check results into the label table (full outer join on address).

    New contract: true, 'Contract'; new non-contract: false, 'EOA'; both with
    a NULL label and audit times ``as_of``. A stored row that was checked
    keeps its label and created_at and gets updated_at ``as_of``; a contract
    becomes 'Contract', a non-contract keeps its source ('EOA' if NULL).
    Unchecked rows are unchanged. ``_changed`` flags rows added or whose
    flag or source changed.
    """
    now = ts_literal(as_of)
    stored = address_labels.select(*LABEL_COLUMNS).withColumn("_stored", F.lit(True))
    chk = checks.select("address", F.col("is_contract").alias("_check"))
    j = stored.join(chk, "address", "full_outer")
    checked = F.col("_check").isNotNull()
    is_stored = F.col("_stored").isNotNull()
    new_flag = F.when(checked, F.col("_check")).otherwise(F.col("is_contract"))
    new_source = (F.when(checked & F.col("_check"), F.lit("Contract"))
                  .when(checked & is_stored, F.coalesce(F.col("flow_source"), F.lit("EOA")))
                  .when(checked, F.lit("EOA"))
                  .otherwise(F.col("flow_source")))
    changed = checked & (~is_stored | ~F.col("is_contract").eqNullSafe(new_flag)
                         | ~F.col("flow_source").eqNullSafe(new_source))
    return j.select(
        "address",
        F.when(is_stored, F.col("label")).alias("label"),
        new_source.alias("flow_source"),
        new_flag.alias("is_contract"),
        F.when(is_stored, F.col("created_at")).otherwise(now).alias("created_at"),
        F.when(checked, now).otherwise(F.col("updated_at")).alias("updated_at"),
        changed.alias("_changed"),
    )


def mark_contracts(raw_swaps: DataFrame, address_labels: DataFrame, account_code: DataFrame,
                   as_of: dt.datetime, min_code_bytes: int = MIN_CODE_BYTES,
                   n: int | None = None) -> DataFrame:
    """Find pending senders, classify those with code, merge into labels.
    Stored contracts are never pending, so they are never checked again."""
    pending = pending_addresses(raw_swaps, address_labels, n)
    code = account_code.join(pending.select("address"), "address", "left_semi")
    return merge_labels(address_labels, classify_contracts(code, min_code_bytes), as_of)


def seed_frame(spark: SparkSession, seeds: Iterable[tuple] = SEED_LABELS) -> DataFrame:
    rows = [(hex_bytes(a), label, source, flag) for a, label, source, flag in seeds]
    schema = T.StructType([T.StructField("address", T.BinaryType()),
                           T.StructField("label", T.StringType()),
                           T.StructField("flow_source", T.StringType()),
                           T.StructField("is_contract", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


def seed_labels(address_labels: DataFrame, seeds: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Seeds whose address is absent, as new label rows (one per address)."""
    now = ts_literal(as_of)
    fresh = (seeds.dropDuplicates(["address"])
             .join(address_labels.select("address"), "address", "left_anti"))
    return fresh.select("address", "label", "flow_source", "is_contract",
                        now.alias("created_at"), now.alias("updated_at"))
