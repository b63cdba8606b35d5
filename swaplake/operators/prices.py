"""Daily USD price tables.

The enrichment accepts any price table unique on (day, token). Where no
price source exists yet, ``placeholder_prices`` builds one from constant
base prices: one row per token and day over the ``days`` days ending at the
run date, each price the base times a factor in [0.95, 1.05) taken from a
hash of (token, day), so that reruns give the same table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swaplake.functions.hex import hex_bytes, to_hex

# Constant base prices of the placeholder table: WBTC-like and WETH-like tokens.
BASE_PRICES = {
    "2260fac5e5542a773aa44fbcfedf7c193bc2c599": 95000.0,
    "c02aaa39b223fe8d0a0e5c4f27ead9083c756cc2": 3500.0,
}


def price_jitter(token: F.Column, day: F.Column) -> F.Column:
    """A factor in [0.95, 1.05) from the first 8 hex digits of
    sha256('<token hex>:<yyyy-MM-dd>')."""
    digest = F.sha2(F.concat(to_hex(token), F.lit(":"), day.cast("string")), 256)
    n = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return (F.lit(9500) + F.pmod(n, F.lit(1000))).cast("decimal(10,0)") * F.lit(0.0001)


def placeholder_prices(spark: SparkSession, as_of: dt.date | dt.datetime,
                       base_prices: Mapping[str, float] = BASE_PRICES, days: int = 30) -> DataFrame:
    """Jittered daily prices for each base token over ``days`` days up to
    ``as_of``, newest day first, then token."""
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    rows = [(hex_bytes(t), float(p)) for t, p in base_prices.items()]
    base = spark.createDataFrame(rows, "token_address binary, base double")
    first = as_of - dt.timedelta(days=days - 1)
    grid = base.select("token_address", "base",
                       F.explode(F.sequence(F.lit(first), F.lit(as_of))).alias("price_date"))
    price = (F.col("base").cast("decimal(20,8)") * price_jitter(F.col("token_address"),
                                                                  F.col("price_date")))
    return (grid.select("price_date", "token_address", price.cast("decimal(20,8)").alias("price_usd"),
                        F.lit(dt.datetime.combine(as_of, dt.time())).cast("timestamp_ntz")
                        .alias("created_at"))
            .orderBy(F.desc("price_date"), F.asc("token_address")))
