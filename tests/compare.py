"""Compare a Spark DataFrame with the rows of a DuckDB query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "dwi_tiles", "dwi_headers", "gradient_files", "series_csv", "exposure_tiles",
    "exposure_meta", "flux_csv", "stack_cells", "tracts",
]


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((x is None, str(type(x)) if x is None else "", x if not isinstance(x, float) else round(x, 6)) for x in row)


def assert_same(df, root: str, sql: str, rel: float = 1e-9, abs_: float = 1e-9, keys: int | None = None):
    """Rows of ``df`` equal the SQL's rows as multisets, floats within tolerance."""
    cols, expected = duck(root, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), (len(got), len(exp))
    k = keys or len(cols)
    got.sort(key=lambda r: _key(r[:k]))
    exp.sort(key=lambda r: _key(r[:k]))
    for g, e in zip(got, exp):
        assert _close(g, e, rel, abs_), (g, e)
