"""USD volume of a fact.

One side is counted: ``abs(amount0) / 10^decimals0 * price0_usd`` when
``price0_usd > 0`` and token0 has known decimals; otherwise the same for
token1; otherwise the fact is unpriced (NULL volume). Token decimals come from
the small ``tokens`` dimension, broadcast behind a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swaplake.operators.sizing import broadcast_if_small


def with_token_decimals(df: DataFrame, tokens: DataFrame) -> DataFrame:
    """Add ``_dec0``/``_dec1``: decimals of token0/token1, NULL if unknown."""
    dims = broadcast_if_small(tokens.select("address", "decimals")
                              .where(F.col("decimals").isNotNull()))
    d0 = dims.select(F.col("address").alias("_a0"), F.col("decimals").alias("_dec0"))
    d1 = dims.select(F.col("address").alias("_a1"), F.col("decimals").alias("_dec1"))
    out = df.join(d0, F.col("token0") == F.col("_a0"), "left")
    out = out.join(d1, F.col("token1") == F.col("_a1"), "left")
    return out.drop("_a0", "_a1")


def side_usd(amount: Column, decimals: Column, price: Column) -> Column:
    return F.abs(amount).cast("double") / F.pow(F.lit(10.0), decimals.cast("double")) \
        * price.cast("double")


def usd_volume() -> Column:
    """Volume expression over a frame carrying ``_dec0``/``_dec1``."""
    side0 = (F.col("price0_usd") > 0) & F.col("_dec0").isNotNull()
    side1 = (F.col("price1_usd") > 0) & F.col("_dec1").isNotNull()
    return (F.when(side0, side_usd(F.col("amount0"), F.col("_dec0"), F.col("price0_usd")))
            .when(side1, side_usd(F.col("amount1"), F.col("_dec1"), F.col("price1_usd"))))


def with_usd_volume(facts: DataFrame, tokens: DataFrame, name: str = "usd") -> DataFrame:
    """Facts with a ``usd`` column (NULL when unpriced)."""
    return with_token_decimals(facts, tokens).withColumn(name, usd_volume()) \
        .drop("_dec0", "_dec1")
