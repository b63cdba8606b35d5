"""Writing intermediate tables to the folder that all executors share."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, functions as F

from swaplake.session import new_state_dir

#: Lets Spark delete the shuffle files of a query when it ends, not when the session does.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: The folders that each table was written to.
_folders: WeakKeyDictionary[DataFrame, list[str]] = WeakKeyDictionary()


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back.

    Later steps then start from stored files: they see the same rows each time,
    and a lost executor costs no more than its running tasks. Shuffle files that
    the write needed are deleted with it.
    """
    spark = df.sparkSession
    path, before = new_state_dir(spark, name), spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = [path]
    return table


def staged_in_parts(df: DataFrame, column: str, step: Callable[[DataFrame], DataFrame], name: str,
                    parts: int = 4) -> DataFrame:
    """Stage ``step(df)`` in several runs, each for a share of the values of a whole-number column.

    Only one share's shuffle files take up disk at a time. ``step`` must treat rows with
    different values apart.
    """
    tables = [staged(step(df.where(F.pmod(F.col(column), F.lit(parts)) == part)), name)
              for part in range(parts)]
    table = reduce(DataFrame.union, tables)
    _folders[table] = [folder for t in tables for folder in _folders[t]]
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables from ``staged`` or ``staged_in_parts`` that no later step reads."""
    for table in tables:
        context = table.sparkSession.sparkContext
        for folder in _folders.pop(table):
            path = context._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
