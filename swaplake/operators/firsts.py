"""Keeping one row per key without moving a hot key's rows to one task.

``first_by`` picks, for every key, the row that sorts first by the given
columns (ascending, NULL last), breaking ties by the remaining columns so
that the choice is fixed. It is a ``min`` over a struct of those columns:
the aggregate runs partially on the map side, so even a key with a third of
all rows (one event delivered again and again) is reduced to one row per
task before the shuffle, where a window would sort all its copies in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[str] = (),
             count_as: str | None = None) -> DataFrame:
    """One row per ``keys``: the first by ``order`` then the other columns,
    each ascending with NULL last; optionally with the number of rows."""
    keys = list(keys)
    ranked = list(order) + [c for c in df.columns if c not in keys and c not in order]
    fields = []
    for i, name in enumerate(ranked):
        fields += [F.col(name).isNull().alias(f"n{i}"), F.col(name).alias(f"v{i}")]
    aggs = [F.min(F.struct(*fields)).alias("_first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    picked = df.groupBy(*keys).agg(*aggs)
    index = {name: i for i, name in enumerate(ranked)}
    cols = [F.col(c) if c in keys else F.col(f"_first.v{index[c]}").alias(c) for c in df.columns]
    if count_as:
        cols.append(F.col(count_as))
    return picked.select(*cols)
