"""Gas lookups answered by a chain node, from its recorded replies.

A lookup of a transaction takes two calls: one for its receipt (gas used) and
one for the transaction (gas price). A call may be tried many times, and its
replies are kept as they came: answers, "no such transaction", timeouts,
refusals, cut-off text. ``lookup_outcomes`` gives every pending transaction
one outcome, so that what failed for now can be tried again and what the node
does not know is not asked for ever.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECEIPT_CALL = "eth_getTransactionReceipt"
TRANSACTION_CALL = "eth_getTransactionByHash"

# What a reply says, in the order in which one outweighs another.
FAILED, UNKNOWN, ANSWERED = 0, 1, 2


def hex_number(text: Column) -> Column:
    """A number in hex text such as ``0x1d4c0``; NULL for other text or beyond 63 bits."""
    digits = F.regexp_extract(text, r"^0[xX]([0-9a-fA-F]{1,16})\z", 1)
    return F.when(digits != "", F.conv(digits, 16, 10).try_cast("bigint"))


def read_replies(replies: DataFrame) -> DataFrame:
    """Each reply with its ``state`` (ANSWERED, UNKNOWN or FAILED), ``gas_used`` or
    ``gas_price`` of an answer, and ``failure`` of a failed one.

    A transaction without a price is an answer; a receipt without gas is not.
    """
    body = F.from_json("body", "result string, error string, broken string",
                       {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "broken"})
    parsed = replies.withColumn("_body", body).withColumn("_result", F.col("_body.result"))
    gas_used = hex_number(F.get_json_object("_result", "$.gasUsed"))
    is_receipt = F.col("method") == RECEIPT_CALL
    failure = (F.when(F.col("http_status").isNull(), F.lit("timeout"))
               .when(F.col("http_status") != 200, F.concat(F.lit("status "), F.col("http_status")))
               .when(F.col("_body").isNull() | F.col("_body.broken").isNotNull(), F.lit("unreadable"))
               .when(F.col("_body.error").isNotNull()
                     | ~F.array_contains(F.json_object_keys("body"), "result"), F.lit("error"))
               .when(F.col("_result").isNotNull() & is_receipt & gas_used.isNull(), F.lit("no gas")))
    state = (F.when(failure.isNotNull(), FAILED).when(F.col("_result").isNull(), UNKNOWN)
             .otherwise(ANSWERED))
    return parsed.select(
        "tx_hash", "method", "attempt", state.alias("state"), failure.alias("failure"),
        F.when(is_receipt, gas_used).alias("gas_used"),
        hex_number(F.get_json_object("_result", "$.gasPrice")).alias("gas_price"))


def lookup_outcomes(pending: DataFrame, replies: DataFrame) -> DataFrame:
    """One row per pending transaction.

    ``outcome`` is 'found' when both calls have an answer at any attempt, 'unknown'
    when the node says of either that there is no such transaction, else 'retry',
    also without any reply. ``gas_used`` and ``gas_price`` are those of a found one;
    ``attempts`` counts its calls and ``last_failure`` says why the latest failed
    call did. An answer outweighs failures and denials before and after it.
    """
    read = read_replies(replies.where(F.col("method").isin(RECEIPT_CALL, TRANSACTION_CALL)))

    def best(method: str) -> Column:
        return F.max(F.when(F.col("method") == method,
                            F.struct("state", "attempt", "gas_used", "gas_price")))

    # one shuffle; each task first reduces a transaction's replies to one row
    per_tx = read.groupBy("tx_hash").agg(
        best(RECEIPT_CALL).alias("_receipt"), best(TRANSACTION_CALL).alias("_transaction"),
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.when(F.col("failure").isNotNull(), F.struct("attempt", "failure"))).alias("_failed"))
    states = [F.coalesce(F.col(f"{c}.state"), F.lit(FAILED)) for c in ("_receipt", "_transaction")]
    outcome = (F.when((states[0] == ANSWERED) & (states[1] == ANSWERED), F.lit("found"))
               .when((states[0] == UNKNOWN) | (states[1] == UNKNOWN), F.lit("unknown"))
               .otherwise(F.lit("retry")))
    found = outcome == "found"
    return (pending.select("tx_hash").join(per_tx, "tx_hash", "left").select(
        "tx_hash", outcome.alias("outcome"),
        F.when(found, F.col("_receipt.gas_used")).alias("gas_used"),
        F.when(found, F.col("_transaction.gas_price")).alias("gas_price"),
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        F.when(~found, F.col("_failed.failure")).alias("last_failure")))
