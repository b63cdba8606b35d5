"""Landed query-API responses: JSON bodies holding lists of swaps.

Bodies are parsed with an explicit schema (``from_json``), so no inference
pass runs and a truncated body parses to NULL instead of failing the job.
Amounts and the log index are read as text so that 39-digit numbers,
fractions and ``NaN`` can be recognised and quarantined rather than rounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from swaplake.functions.hex import from_hex
from swaplake.operators.firsts import first_by

SWAP_ELEMENT = T.StructType([
    T.StructField(name, T.StringType()) for name in (
        "block_time", "tx_hash", "log_index", "pool_address", "token0", "token1",
        "amount0", "amount1", "sender")
])

BODY = T.StructType([
    T.StructField("data", T.StructType([
        T.StructField("raw_swaps", T.ArrayType(T.StringType())),
    ])),
])

ID_WIDTHS = (("tx_hash", 32), ("pool_address", 32), ("token0", 20), ("token1", 20),
             ("sender", 20))
_INTEGER = r"^[+-]?[0-9]{1,38}\z"
_DATED = r"^[+-]?[0-9]{4,}-"


def tag_responses(responses: DataFrame, ids: Sequence[str] = ("response_id",)) -> DataFrame:
    """Each response, named by its ``ids`` columns, with its parsed body (``_body``) and the reason it
    fails (``reason``, NULL for a good response). This is the one pass that
    parses JSON; a job that needs several outputs stores it once."""
    parsed = responses.withColumn("_body", F.from_json("body", BODY, {"mode": "PERMISSIVE"}))
    # inside a list, text after the closing brace makes the whole unparsable
    alone = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), "array<string>")
    has_errors = F.array_contains(F.json_object_keys("body"), "errors")
    reason = (F.when(~F.col("http_status").eqNullSafe(200), F.lit("http_status"))
              .when(F.col("body").isNull(), F.lit("no_body"))
              .when(F.col("_body").isNull() | F.coalesce(F.size(alone) != 1, F.lit(True)),
                    F.lit("unparsable"))
              .when(has_errors, F.lit("errors"))
              .when(F.col("_body.data.raw_swaps").isNull(), F.lit("no_swap_list")))
    return parsed.select(*ids, "fetched_at", "http_status", "_body",
                         reason.alias("reason"))


def split_tagged(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(elements, errors) of tagged responses; see ``parse_responses``."""
    errors = tagged.where(F.col("reason").isNotNull()).select(
        "response_id", "fetched_at", "http_status", "reason")
    elements = (tagged.where(F.col("reason").isNull())
                .select("response_id", "fetched_at", F.col("_body.data.raw_swaps").alias("swaps")))
    return swap_elements(elements), errors


def swap_elements(lists: DataFrame) -> DataFrame:
    """One row per element of the ``swaps`` lists, its fields as text. Each element
    is parsed by itself: one that is no object spoils no other."""
    return (lists.select("response_id", "fetched_at", F.explode("swaps").alias("e"))
            .withColumn("e", F.from_json("e", SWAP_ELEMENT))
            .select("response_id", "fetched_at", "e.*"))


def parse_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(elements, errors). Elements: one row per swap element of a good
    response, all text, with the response's id and fetch time. Errors: one
    row per response that is not a 200 with a parsable body, no ``errors``
    key and a list at ``data.raw_swaps``."""
    return split_tagged(tag_responses(responses))


def type_elements(elements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(swaps, rejects): typed swaps of valid elements, and invalid elements
    with the first failing field as the reason."""
    ids = {name: from_hex(F.col(name), width) for name, width in ID_WIDTHS}
    # a time without a date would be taken as one of today
    time_text = F.trim("block_time")
    block_time = F.when(time_text.rlike(_DATED), time_text.try_cast("timestamp").cast("timestamp_ntz"))
    log_text = F.trim("log_index")
    log_index = F.when(log_text.rlike(r"^[+-]?[0-9]{1,10}\z"), log_text.try_cast("int"))
    amounts = {name: F.when(F.trim(name).rlike(_INTEGER), F.trim(name).try_cast("decimal(38,0)"))
               for name in ("amount0", "amount1")}
    checks = [("block_time", block_time), ("tx_hash", ids["tx_hash"]), ("log_index", log_index),
              ("pool_address", ids["pool_address"]), ("token0", ids["token0"]),
              ("token1", ids["token1"]), ("amount0", amounts["amount0"]),
              ("amount1", amounts["amount1"]), ("sender", ids["sender"])]
    reason = None
    for name, value in checks:
        cond = value.isNull()
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    typed = elements.select(
        "response_id", "fetched_at", *[v.alias(n) for n, v in checks],
        reason.alias("reject_reason"),
        *[F.col(n).alias(f"_raw_{n}") for n, _ in checks])
    swaps = typed.where(F.col("reject_reason").isNull()).select(
        "response_id", "fetched_at", *[n for n, _ in checks])
    rejects = typed.where(F.col("reject_reason").isNotNull()).select(
        "response_id", "fetched_at", "reject_reason",
        *[F.col(f"_raw_{n}").alias(n) for n, _ in checks])
    return swaps, rejects


def first_delivery(swaps: DataFrame) -> DataFrame:
    """One row per swap key: the copy of the earliest response (fetch time,
    then response id)."""
    return (first_by(swaps, ["tx_hash", "log_index"], ["fetched_at", "response_id"])
            .drop("response_id", "fetched_at"))
