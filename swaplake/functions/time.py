"""Date and clock helpers. Block times are ``timestamp_ntz`` in UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def block_date(col: Column | str = "block_time") -> Column:
    """The UTC calendar day of a block time."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c)


def ts_literal(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def age_hours(col: Column | str, as_of: dt.datetime) -> Column:
    """Hours from a timestamp to ``as_of``, as a double."""
    c = F.col(col) if isinstance(col, str) else col
    seconds = F.unix_timestamp(ts_literal(as_of).cast("timestamp")) - \
        F.unix_timestamp(c.cast("timestamp"))
    return seconds.cast("double") / F.lit(3600.0)


def lag_hours(later: Column | str, earlier: Column | str) -> Column:
    """Hours between two timestamps (``later - earlier``), as a double."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a.cast("timestamp")) - F.unix_micros(b.cast("timestamp"))) \
        .cast("double") / F.lit(3_600_000_000.0)


def run_stamp(as_of: dt.date | dt.datetime) -> str:
    """The ``yyyyMMdd`` stamp that names a run's outputs."""
    return as_of.strftime("%Y%m%d")
