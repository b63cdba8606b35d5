"""The hand-kept label file: an all-text CSV with a header.

Addresses come in mixed forms and may repeat with conflicting values, so the
loader normalizes them, parses the flag, and sends malformed and repeated
addresses to rejects instead of letting a repeat multiply swap rows later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swaplake.functions.hex import is_hex_of, normalize_hex
from swaplake.operators.sizing import broadcast_if_small, matching
from swaplake.schemas import LABEL_SHEET


def read_label_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the label file with an explicit all-text schema and a header line.

    Quoted text keeps its commas, quotes (written twice), line breaks and outer
    spaces; an empty field is NULL, quoted or not. Records may span lines, so one
    task reads one file: a hand-kept file is small.
    """
    rows = (spark.read.schema(LABEL_SHEET)
            .options(header=True, enforceSchema=False, multiLine=True, lineSep="\n", quote='"',
                     escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                     emptyValue="")
            .csv(path))
    return rows.select([F.nullif(F.col(c), F.lit("")).alias(c) for c in rows.columns])


def parse_flag(col: F.Column) -> F.Column:
    text = F.lower(F.trim(col))
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def parse_label_sheet(sheet: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(labels, rejects). Labels: one row per valid address that occurs in
    exactly one valid row; address as bytes, flag parsed, empty source NULL.
    Rejects keep the raw row and a reason."""
    source = F.trim(F.col("flow_source"))
    parsed = sheet.select(
        "*",
        normalize_hex("address").alias("_addr_hex"),
        is_hex_of("address", 20).alias("_valid"),
        F.when(source != "", source).alias("_flow_source"),
        parse_flag(F.col("is_contract")).alias("_is_contract"))
    valid = parsed.where("_valid")
    per_address = valid.groupBy("_addr_hex").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min(F.struct("label", "_flow_source", "_is_contract")).alias("_row"))
    labels = per_address.where(F.col("_copies") == 1).select(
        F.unhex("_addr_hex").alias("address"), F.col("_row.label").alias("label"),
        F.col("_row._flow_source").alias("flow_source"),
        F.col("_row._is_contract").alias("is_contract"))
    repeated = broadcast_if_small(per_address.where(F.col("_copies") > 1).select("_addr_hex"))
    rejects = (parsed.where(~F.col("_valid"))
               .select("address", "label", "flow_source", "is_contract",
                       F.lit("invalid_address").alias("reject_reason"))
               .unionByName(valid.join(repeated, "_addr_hex", "left_semi").select(
                   "address", "label", "flow_source", "is_contract",
                   F.lit("repeated_address").alias("reject_reason"))))
    return labels, rejects


def compare_labels(accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """Each accepted label row against the stored one of its address: ``outcome``
    is 'added' without a stored row, 'same' if label, source and flag are equal
    (text exactly; empty stored text counts as NULL), else 'differs'."""
    values = ("label", "flow_source", "is_contract")
    old = stored.select("address", F.struct(
        F.nullif("label", F.lit("")).alias("label"),
        F.nullif("flow_source", F.lit("")).alias("flow_source"), "is_contract").alias("_old"))
    joined = accepted.join(matching(old, accepted, ["address"]), "address", "left")
    same = F.lit(True)
    for name in values:
        same = same & F.col(name).eqNullSafe(F.col(f"_old.{name}"))
    outcome = (F.when(F.col("_old").isNull(), F.lit("added")).when(same, F.lit("same"))
               .otherwise(F.lit("differs")))
    return joined.select("address", outcome.alias("outcome"),
                         *[F.col(c).alias(f"file_{c}") for c in values])
