"""Tables written between the steps of a job."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pandas as pd

from swaplake.llm.line_dedup import drop_repeated_lines
from swaplake.llm.staging import discard, staged, staged_in_parts
from swaplake.session import checkpoint_root


def test_staged_tables_leave_no_shuffle_files(spark):
    folder = Path(spark.conf.get("spark.local.dir", tempfile.gettempdir()))
    files = lambda: set(folder.glob("blockmgr-*/*/shuffle_*"))
    before = files()
    rows = staged(spark.range(1000).repartition(7, "id"), "rows")
    assert not files() - before
    assert rows.count() == 1000


def test_discarded_tables_leave_no_files(spark):
    folder = Path(checkpoint_root(spark).removeprefix("file:")) / "swaplake" / "discarded"
    kept = staged(spark.range(10), "discarded")
    discard(staged(spark.range(10), "discarded"),
            staged_in_parts(spark.range(10), "id", lambda part: part, "discarded"))
    assert len(list(folder.iterdir())) == 1
    assert kept.count() == 10


def test_join_keys_of_lines_are_deleted_once_read(spark):
    folder = Path(checkpoint_root(spark).removeprefix("file:")) / "swaplake"
    files = lambda: {p for name in ("lines", "stars", "unsettled", "found", "line-texts")
                     for p in folder.glob(f"{name}/*")}
    before = files()
    lines = ["one line of seven words stands here", "one line of seven words stood here",
             "nothing else is at all like this one"]
    docs = spark.createDataFrame(pd.DataFrame({"doc_id": range(3), "text": lines}))
    found = {r.doc_id: r.n_removed for r in drop_repeated_lines(docs).collect()}
    assert found == {0: 0, 1: 1, 2: 0}
    assert not files() - before
