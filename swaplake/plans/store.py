"""Versioned Parquet tables with insert-if-absent, append and date replacement.

Parquet folders have no keys and no atomic multi-folder update, so a stored
table is a set of immutable data folders plus a small version log:

    <table>/data/<load id>/[block_date=.../]part-*.parquet
    <table>/_versions/v=<n>/part-*.json     one row per live data folder

A version row names a data folder (or an adopted existing table) and the
block dates it no longer serves because a later folder rebuilt them. A
writer first writes its data folder, then commits a new version; readers
resolve the newest committed version, so they see the old or the new table,
never a mix, and an unfinished write is never read. A version may carry a
note (such as the run it completes) so that a job can resume after a stop.
Small new folders are merged as they pile up, so a table fed by a stream
stays at a few folders.
One writer per table is assumed; a retried insert is safe because it
inserts only keys that are still absent.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from swaplake.operators.firsts import first_by

_VERSION_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("exclude_dates", T.ArrayType(T.StringType()), True),
    T.StructField("note", T.StringType(), True),
    T.StructField("row_count", T.LongType(), True),
])
_VERSION_READ_SCHEMA = T.StructType(_VERSION_SCHEMA.fields + [T.StructField("v", T.LongType())])
_VERSION_DIR = re.compile(r"/_versions/v=(\d+)/")

# Folders beyond this number are merged where that is cheap.
MERGE_ABOVE = 8


class Entry(NamedTuple):
    """A live data folder: its name (or an adopted table's full path), the
    dates it no longer serves, and its rows when written (None if adopted)."""
    path: str
    exclude_dates: tuple[str, ...] = ()
    row_count: int | None = None


class VersionedTable:
    """A stored table at ``root`` with an optional date partition column."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 partition_column: str | None = None, cluster_by: Sequence[str] | None = None):
        self.spark = spark
        self.cluster_by = list(cluster_by) if cluster_by else None
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_column = partition_column
        self._state: tuple[int | None, list[Entry], str | None] | None = None

    # -- version log -------------------------------------------------------
    def _newest_version(self) -> int | None:
        """The highest committed version number, from a listing of the log
        folder alone: a table fed by a stream commits a version per batch,
        so the log is never read whole."""
        try:
            files = (self.spark.read.schema(_VERSION_READ_SCHEMA)
                     .json(f"{self.root}/_versions").inputFiles())
        except AnalysisException:
            return None
        found = [int(m.group(1)) for f in files if (m := _VERSION_DIR.search(f))]
        return max(found) if found else None

    def _load_state(self) -> tuple[int | None, list[Entry], str | None]:
        if self._state is None:
            v = self._newest_version()
            live = [] if v is None else (self.spark.read.schema(_VERSION_SCHEMA)
                                         .json(f"{self.root}/_versions/v={v}").collect())
            if not live:
                self._state = (None, [], None)
            else:
                entries = [Entry(r["path"], tuple(r["exclude_dates"] or ()), r["row_count"])
                           for r in live if r["path"]]
                self._state = (v, entries, live[0]["note"])
        return self._state

    def refresh(self) -> None:
        """Forget the cached version so the next read resolves it again."""
        self._state = None

    def current_version(self) -> int | None:
        return self._load_state()[0]

    def note(self) -> str | None:
        """The note of the current version."""
        return self._load_state()[2]

    def _entries(self) -> list[Entry]:
        return list(self._load_state()[1])

    def _commit(self, entries: Sequence[Entry], note: str | None = None) -> int:
        current = self.current_version()
        version = 0 if current is None else current + 1
        rows = [(e.path, list(e.exclude_dates), note, e.row_count) for e in entries] or [
            ("", [], note, None)]
        (self.spark.createDataFrame(rows, _VERSION_SCHEMA).coalesce(1)
         .write.mode("errorifexists").json(f"{self.root}/_versions/v={version}"))
        self._state = (version, list(entries), note)
        return version

    # -- reads -------------------------------------------------------------
    def exists(self) -> bool:
        return self.current_version() is not None

    def _data_path(self, entry: str) -> str:
        """Entries are data folder names, or full paths of adopted tables."""
        if entry.startswith("/") or "://" in entry or entry.startswith("file:"):
            return entry
        return f"{self.root}/data/{entry}"

    def _columns(self, keep_partition: bool) -> list[str]:
        cols = list(self.schema.fieldNames())
        if keep_partition and self.partition_column and self.partition_column not in cols:
            cols.append(self.partition_column)
        return cols

    def read(self, keep_partition: bool = False) -> DataFrame:
        """The table as of its newest committed version."""
        cols = self._columns(keep_partition)
        entries = self._entries()
        if not entries:
            empty = self.spark.createDataFrame([], self.schema)
            return self._with_partition(empty).select(*cols)
        return self._read_entries(entries).select(*cols)

    def _read_entries(self, entries: Sequence[Entry]) -> DataFrame:
        out = None
        for entry in entries:
            df = self._read_one(self._data_path(entry.path))
            if entry.exclude_dates and self.partition_column:
                date = F.col(self.partition_column).cast("string")
                df = df.where(date.isNull() | ~date.isin(list(entry.exclude_dates)))
            out = df if out is None else out.unionByName(df)
        return out

    def _read_one(self, path: str) -> DataFrame:
        schema = self.schema
        pc = self.partition_column
        if pc and pc not in schema.fieldNames() and "/data/" in path:
            schema = T.StructType(schema.fields + [T.StructField(pc, T.DateType(), True)])
            return self.spark.read.schema(schema).option("basePath", path).parquet(path)
        return self._with_partition(self.spark.read.schema(schema).parquet(path))

    # -- writes ------------------------------------------------------------
    def _write_folder(self, df: DataFrame) -> tuple[str, int]:
        """Write ``df`` as a new immutable data folder; returns its name and
        row count (read from the written files, not recomputed)."""
        name = uuid.uuid4().hex
        path = f"{self.root}/data/{name}"
        df = df.select(*self._columns(True))
        if self.partition_column:
            # Adaptive execution splits a busy date over many tasks and puts
            # quiet ones together. Rows are sorted by key inside each file, so
            # Parquet row-group statistics skip files on key lookups.
            df = (df.hint("rebalance", F.col(self.partition_column))
                  .sortWithinPartitions(self.partition_column, *(self.cluster_by or [])))
        writer = df.write.mode("errorifexists")
        if self.partition_column:
            writer = writer.partitionBy(self.partition_column)
        writer.parquet(path)
        written = self._read_one(path).count()
        return name, written

    def adopt(self, path: str, note: str | None = None) -> None:
        """Start the table from an existing Parquet table at ``path`` without
        copying it: the version simply refers to it."""
        self._commit(self._entries() + [Entry(path)], note)

    def append(self, df: DataFrame, note: str | None = None) -> int:
        """Append rows as a new data folder and commit; returns rows written."""
        name, written = self._write_folder(self._with_partition(df))
        entries = self._entries() + ([Entry(name, (), written)] if written else [])
        self._commit(entries, note)
        self._merge_small_folders()
        return written

    def _merge_small_folders(self) -> None:
        """Past ``MERGE_ABOVE`` folders, rewrite the newest ones as one.

        The merge starts at the first folder that has no more rows than all
        folders after it together. What stays apart therefore at least halves
        from folder to folder: their number grows with the logarithm of the
        table, and each row is rewritten about as many times."""
        entries = self._entries()
        if len(entries) <= MERGE_ABOVE:
            return
        for start, entry in enumerate(entries[:-1]):
            later = [e.row_count for e in entries[start + 1:]]
            if None not in (entry.row_count, *later) and entry.row_count <= sum(later):
                name, written = self._write_folder(self._read_entries(entries[start:]))
                merged = [Entry(name, (), written)] if written else []
                self._commit(entries[:start] + merged, self.note())
                return

    def overwrite(self, df: DataFrame, note: str | None = None) -> int:
        """Replace the whole table by ``df`` (a new version)."""
        name, written = self._write_folder(self._with_partition(df))
        self._commit([Entry(name, (), written)], note)
        return written

    def compact(self, note: str | None = None) -> int:
        """Rewrite the current version into one data folder as a new version,
        without changing its rows. Old folders stay until removed by the
        operator, so readers of the previous version are not disturbed."""
        keep = self.note() if note is None else note
        return self.overwrite(self.read(keep_partition=True), keep)

    def replace_dates(self, df: DataFrame, dates: Iterable[str], note: str | None = None) -> int:
        """Replace the rows of the given partition dates by ``df``'s rows."""
        dates = sorted({str(d) for d in dates})
        df = self._with_partition(df).where(
            F.col(self.partition_column).cast("string").isin(dates))
        name, written = self._write_folder(df)
        entries = [e._replace(exclude_dates=tuple(sorted({*e.exclude_dates, *dates})))
                   for e in self._entries()]
        self._commit(entries + [Entry(name, (), written)], note)
        self._merge_small_folders()
        return written

    def insert_if_absent(self, df: DataFrame, keys: Sequence[str],
                         order: Sequence | None = None, note: str | None = None,
                         dates: Iterable[str] | None = None, unique: bool = False) -> int:
        """Insert rows whose key is not stored; the stored row wins and a key
        repeated in ``df`` lands once (the first by ``order``).

        Copies of one key can carry different dates, so the key columns of
        all stored partitions are compared. A caller that knows every date under
        which these keys can be stored names them in ``dates``; then only
        those partitions are read. A caller whose rows are already one per key
        passes ``unique=True`` and saves the shuffle that would collapse
        repeats."""
        incoming = self._with_partition(df if unique else dedupe_keys(df, keys, order))
        if self._entries():
            stored = self.read(keep_partition=True)
            if self.partition_column and dates is not None:
                stored = stored.where(F.col(self.partition_column).cast("string")
                                      .isin(sorted({str(d) for d in dates})))
            incoming = incoming.join(stored.select(*keys), list(keys), "left_anti")
        return self.append(incoming, note)

    def _with_partition(self, df: DataFrame) -> DataFrame:
        col = self.partition_column
        if col and col not in df.columns:
            df = df.withColumn(col, F.to_date("block_time"))
        return df


def dedupe_keys(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """One row per key; with ``order`` (column names, ascending, NULL last)
    the first row by it, else any row. Both collapse repeats map-side."""
    if not order:
        return df.dropDuplicates(list(keys))
    return first_by(df, keys, order)
