"""DuckDB SQL that states independently what many jobs return.

Each ``<job>.sql`` file sits beside the code of its job and reads the stored
tables under their own names. Reports over the fact table refer to a
relation ``facts``; they are completed here with the fact enrichment SQL as
a common table expression. The SQL serves as a cross-check of the Spark
plans; it is not used by the jobs themselves.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent
_FOLDERS = ("operators", "sources", "plans")
_USES_FACTS = re.compile(r"\b(FROM|JOIN)\s+facts\b", re.IGNORECASE)


def _sql_files() -> dict[str, str]:
    out = {}
    for folder in _FOLDERS:
        for path in sorted((_PACKAGE / folder).glob("*.sql")):
            out[path.stem] = path.read_text()
    return out


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL over the tables registered as views."""
    files = _sql_files()
    facts = files["swap_facts"]
    out = {}
    for name, sql in files.items():
        if name != "swap_facts" and _USES_FACTS.search(sql):
            sql = f"WITH facts AS (\n{facts}\n)\nSELECT * FROM (\n{sql.rstrip().rstrip(';')}\n)"
        out[name] = sql
    return out
