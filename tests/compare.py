"""Compare a Spark result with the same query stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = [
    "device_signals",
    "target_locations",
    "location_lists",
    "list_feed",
    "grid_cell_map",
    "campaigns",
    "impressions",
    "store_visits",
    "device_segments",
    "household_records",
    "postal_households",
    "parcels",
    "device_pings",
]


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 3)))
        else:
            out.append((2, repr(v)))
    return out


def same(a, b, rel=1e-9, abs_tol=1e-6):
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(b, float) and isinstance(a, int):
        return math.isclose(float(a), b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


def assert_matches_sql(df, sql: str, tables_dir: str, columns: list[str] | None = None):
    """Spark rows equal DuckDB rows as multisets (floats within tolerance)."""
    got_rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    cols, want_rows = duckdb_rows(sql, tables_dir)
    want_rows = [tuple(_norm(v) for v in r) for r in want_rows]
    assert df.columns == cols, (df.columns, cols)
    if columns is not None:
        assert df.columns == columns
    assert len(got_rows) == len(want_rows), (len(got_rows), len(want_rows))
    got_rows.sort(key=_sort_key)
    want_rows.sort(key=_sort_key)
    for g, w in zip(got_rows, want_rows):
        assert same(g, w), (g, w)
