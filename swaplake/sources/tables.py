"""Reading stored tables with their explicit schemas.

A table named ``name`` lives at ``{folder}/{name}.parquet`` (a file or a
folder of part files, possibly partitioned). Reading with the declared schema
means no inference pass, and Catalyst prunes columns and pushes filters into
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swaplake.schemas import TABLES


def scan_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a Parquet table at ``path`` with an explicit schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the stored table ``name`` from ``folder``."""
    return scan_table(spark, table_path(folder, name), TABLES[name])


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).raw_swaps``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
