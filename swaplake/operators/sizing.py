"""Size-checked broadcasts.

A side is broadcast only after a bounded count proves it has at most
``max_rows`` rows: ``limit(max_rows + 1).count()`` stops reading as soon as
the bound is passed, so the check costs little even on a large table. Past
the bound the join is left to the planner (sort-merge, with adaptive
execution splitting skewed partitions).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bounds for dimensions that are broadcast when small. A label row is
# about 40 bytes once pruned to the joined columns; a price row about 30.
MAX_BROADCAST_ROWS = 1_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (bounded count)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is within ``max_rows``."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def matching(large: DataFrame, few: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``large`` whose key occurs in ``few``; ``large`` is only scanned,
    not shuffled, as long as ``few`` is small."""
    wanted = broadcast_if_small(few.select(*keys).distinct())
    return large.join(wanted, list(keys), "left_semi")


def absent_from(few: DataFrame, large: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``few`` whose key does not occur in ``large``. Only the keys that
    both have meet the rows of ``few``, so ``large`` stays where it is."""
    return few.join(matching(large.select(*keys), few, keys), list(keys), "left_anti")
