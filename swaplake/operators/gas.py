"""Transaction gas: pending lookups and receipt fetches.

Pending transactions are the distinct hashes of landed swaps without a gas
row (``left_anti``, never a left join plus NULL test). A lookup is a join to a
receipts table, or to the replies of a chain node (``sources.node_replies``);
one that fails yields no row, so the transaction stays pending for the next run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swaplake.functions.time import ts_literal


def pending_receipts(raw_swaps: DataFrame, tx_gas: DataFrame, n: int | None = None) -> DataFrame:
    """Distinct landed transactions with no stored gas row; with ``n`` the
    ``n`` smallest hashes."""
    txs = raw_swaps.select("tx_hash").distinct()
    out = txs.join(tx_gas.select("tx_hash"), "tx_hash", "left_anti")
    if n is not None:
        out = out.orderBy("tx_hash").limit(n)
    return out


def fetch_tx_gas(pending: DataFrame, receipts: DataFrame) -> DataFrame:
    """Gas of pending transactions found in receipts; a miss gives no row."""
    return receipts.select("tx_hash", "gas_used", "gas_price").join(
        pending.select("tx_hash"), "tx_hash", "left_semi")


def new_gas_rows(found: DataFrame, as_of: dt.datetime) -> DataFrame:
    return found.select("tx_hash", F.col("gas_used").cast("long"), F.col("gas_price").cast("long"),
                        ts_literal(as_of).alias("created_at"))
