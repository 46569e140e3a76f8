"""Table folders, and results of Spark and DuckDB as comparable rows."""

from __future__ import annotations

import math
import os
from pathlib import Path


def data_dir() -> Path:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        try:
            import pandas as pd

            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts.isoformat()
        except (TypeError, ValueError):
            return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records, columns):
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: repr(t))


def spark_rows(df):
    cols = df.columns
    return cols, rows_of([r.asDict(recursive=True) for r in df.collect()], cols)


def duck_rows(sql: str, folder: Path, columns):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in folder.glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    recs = [dict(zip(names, row)) for row in rel.fetchall()]
    return rows_of(recs, columns)
