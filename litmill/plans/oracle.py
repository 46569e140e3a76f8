"""Reference SQL for DuckDB, one file per query in ``sql/``, over views named as the tables.

The SQL states what a query returns in plain relational terms and is used
to cross-check the Spark jobs.  Files starting with ``_`` are shared
fragments substituted into the others as ``{lines}``, ``{hits}``,
``{terms}`` and ``{names}``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
FRAGMENTS = {"lines": "_lines.sql", "hits": "_hits.sql", "terms": "_terms.sql", "names": "_names.sql"}


def _read(name: str) -> str:
    text = (SQL_DIR / name).read_text()
    return "\n".join(line for line in text.splitlines() if not line.startswith("--"))


def sql_for(query: str) -> str:
    """The complete SQL of one query, fragments substituted."""
    text = _read(f"{query}.sql")
    for key, frag in FRAGMENTS.items():
        text = text.replace("{" + key + "}", _read(frag))
    return text


def all_sql() -> dict[str, str]:
    """SQL of every query that has a file."""
    return {p.stem: sql_for(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
