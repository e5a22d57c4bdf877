"""Reference SQL of the plans, as single DuckDB statements over the raw tables.

Each ``<query>.sql`` file beside the plan modules states what its query
returns in plain SQL (brute force where the Spark plan takes a shortcut);
``oracle_views.sql`` holds the shared views. ``reference_sql`` inlines the
views as common table expressions so one statement runs against views of
the raw tables named after them.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).resolve().parent
_VIEW = re.compile(r"CREATE OR REPLACE TEMP VIEW (\w+) AS\s+(.*?);\s*(?=--|CREATE|\Z)", re.S)


def _views() -> list[tuple[str, str]]:
    text = (_HERE / "oracle_views.sql").read_text()
    text = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return [(m.group(1), m.group(2).strip()) for m in _VIEW.finditer(text)]


def reference_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "oracle_views")


def reference_sql(name: str) -> str:
    """One self-contained statement computing query ``name``."""
    query = (_HERE / f"{name}.sql").read_text().strip().rstrip(";")
    ctes = ",\n".join(f"{view} AS (\n{body}\n)" for view, body in _views())
    if query[:4].upper() == "WITH":
        return f"WITH {ctes},\n{query[4:].lstrip()}"
    return f"WITH {ctes}\n{query}"
