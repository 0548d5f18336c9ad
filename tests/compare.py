"""Row comparison for query results: order-insensitive, floats to a relative tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os


def _norm(v):
    if isinstance(v, dt.datetime):
        return ("ts", round(v.timestamp()))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (bool, int)):
        return ("f", float(v))
    return v


def _key(row):
    return tuple(("f", round(x[1], 6)) if isinstance(x, tuple) and x and x[0] == "f" else x for x in row)


def _close(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple) and a and b and a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and a and a[0] == "f" and isinstance(b, int) and not isinstance(b, bool):
        return math.isclose(a[1], b, rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def same_rows(got: list[tuple], want: list[tuple]) -> tuple[bool, str]:
    if len(got) != len(want):
        return False, f"row count {len(got)} != {len(want)}"
    g = sorted((tuple(_norm(x) for x in r) for r in got), key=lambda r: repr(_key(r)))
    w = sorted((tuple(_norm(x) for x in r) for r in want), key=lambda r: repr(_key(r)))
    for a, b in zip(g, w):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"first difference: {a} != {b}"
    return True, ""


def duckdb_over(folder: str):
    """A DuckDB connection with every Parquet table of `folder` as a view under its name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con
