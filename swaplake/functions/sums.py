"""Sums of whole numbers with up to 38 digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT = "100000000000000000000BD"


def halves(name: str) -> tuple[Column, Column]:
    """The upper 18 and the lower 20 digits of a decimal(38,0) column."""
    return (F.expr(f"CAST({name} div {_UNIT} AS DECIMAL(20,0))"),
            F.expr(f"CAST({name} % {_UNIT} AS DECIMAL(20,0))"))


def whole(high: Column, low: Column) -> Column:
    """The number whose halves, or sums of halves, are given.

    The lower part is carried over and given the sign of the upper one first, so
    no step is larger than the number itself.
    """
    unit = F.expr(_UNIT)
    upper = high.cast("decimal(38,0)") + F.call_function("div", low, unit)
    lower = (low % unit).cast("decimal(38,0)")
    borrow = (F.when((upper > 0) & (lower < 0), F.lit(1)).when((upper < 0) & (lower > 0), F.lit(-1))
              .otherwise(F.lit(0)))
    upper, lower = upper - borrow, lower + borrow * unit
    return (upper.cast("decimal(18,0)") * unit).cast("decimal(38,0)") + lower


def exact_sum(name: str) -> Column:
    """The sum of a decimal(38,0) column, whatever the order of its rows.

    The halves are summed apart, so partial sums never run over. A total of more
    than 38 digits is an error.
    """
    high, low = halves(name)
    return whole(F.sum(high), F.sum(low))
