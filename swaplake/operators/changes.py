"""Applying an ordered log of changes to keyed tables.

The log holds changes of several kinds, each with an id that grows with time.
Per key only the last one counts, found by an aggregation whose partial step
collapses a key that changes again and again before the shuffle. The table
itself is scanned once and not shuffled while the changes are few.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swaplake.operators.sizing import absent_from, broadcast_if_small


class ChangeKind(NamedTuple):
    """How changes of one kind map to a table: its key, the columns that a
    change sets, and those that must be present for a change to count."""
    keys: dict[str, str]
    sets: tuple[str, ...]
    needs: tuple[str, ...] = ()


KINDS = {
    "receipt": ChangeKind({"tx_hash": "id"}, ("gas_used", "gas_price"), ("gas_used",)),
    "label": ChangeKind({"address": "id"}, ("label", "flow_source", "is_contract")),
    "price": ChangeKind({"price_date": "price_date", "token_address": "id"}, ("price_usd",),
                        ("price_date", "price_usd")),
}


def last_changes(log: DataFrame, kind: str) -> DataFrame:
    """The last change per key of one kind: key columns, the columns it sets,
    ``change_id`` and ``changed_at``. Incomplete changes are passed over, so
    an earlier complete one stays in force."""
    spec = KINDS[kind]
    rows = log.where(F.col("kind") == kind)
    for name in spec.needs:
        rows = rows.where(F.col(name).isNotNull())
    values = F.struct("change_id", "changed_at", *spec.sets)
    return (rows.groupBy(*[F.col(source).alias(key) for key, source in spec.keys.items()])
            .agg(F.max_by(values, "change_id").alias("_last")).select(*spec.keys, "_last.*"))


def apply_changes(stored: DataFrame, changes: DataFrame, keys: Sequence[str], sets: Sequence[str],
                  added: dict[str, Column] | None = None) -> DataFrame:
    """``stored`` after ``changes`` (one row per key, as from ``last_changes``).

    A stored row with a change takes the columns in ``sets``, NULLs included, and
    keeps its others. A change without a stored row adds one; its other columns
    are those in ``added`` (expressions over the change), else NULL.
    """
    keys, added = list(keys), added or {}
    news = changes.select(*keys, F.struct(*sets).alias("_new"))
    joined = stored.join(broadcast_if_small(news), keys, "left")
    changed = joined.select(*[
        F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c)
        if c in sets else F.col(c) for c in stored.columns])
    types = {f.name: f.dataType for f in stored.schema.fields}
    fresh = absent_from(changes, stored, keys).select(*[
        (F.col(c) if c in keys or c in sets else added.get(c, F.lit(None))).cast(types[c]).alias(c)
        for c in stored.columns])
    return changed.unionByName(fresh)


def change_table(stored: DataFrame, log: DataFrame, kind: str) -> DataFrame:
    """``stored`` after all changes of one kind in the log; an added row was
    created, and last updated, when it was changed."""
    spec = KINDS[kind]
    at = {"created_at": F.col("changed_at"), "updated_at": F.col("changed_at")}
    return apply_changes(stored, last_changes(log, kind), list(spec.keys), spec.sets, at)
