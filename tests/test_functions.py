"""Column functions on small hand-made rows."""

from __future__ import annotations

from swaplake.functions.hex import from_hex, normalize_hex, to_hex


def word(value: int) -> bytes:
    return (value % (1 << 256)).to_bytes(32, "big")


def test_hex_forms(spark):
    forms = [" 0xAB12 ", "\\xab12", "AB12", "0Xab12", "ab1", "zz12", None]
    df = spark.createDataFrame([(f,) for f in forms], "t string")
    rows = df.select(normalize_hex("t").alias("n"), to_hex(from_hex("t", 2)).alias("h")).collect()
    assert [r["h"] for r in rows] == ["ab12", "ab12", "ab12", "ab12", None, None, None]
    assert rows[0]["n"] == "ab12"


def test_placeholder_prices_repeatable(spark):
    import datetime as dt

    from swaplake.operators.prices import placeholder_prices
    a = placeholder_prices(spark, dt.date(2026, 7, 30)).collect()
    b = placeholder_prices(spark, dt.date(2026, 7, 30)).collect()
    assert a == b and len(a) == 60
    assert a[0]["price_date"] == dt.date(2026, 7, 30)
    for r in a:
        base = 95000 if r["token_address"].hex().startswith("2260") else 3500
        assert 0.95 * base <= float(r["price_usd"]) < 1.05 * base


def test_ensure_export_columns(spark):
    from swaplake.constants import FACT_COLUMNS
    from swaplake.sources.export import ensure_export_columns
    df = spark.createDataFrame([(2, "x")], "log_index int, flow_source string")
    out = ensure_export_columns(df)
    assert out.columns == list(FACT_COLUMNS)
    row = out.first()
    assert (row["hop_index"], row["gas_used"], row["tx_hash"], row["log_index"]) == (0, 0, "", 2)
