"""Comparing a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

REL_TOL = 1e-9
ABS_TOL = 1e-9


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for p in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def normal(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time(0) else v
    if isinstance(v, (list, tuple)):
        return tuple(normal(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def sort_key(row):
    return tuple((x is None, repr(x) if not isinstance(x, float) else f"{x:.6e}") for x in row)


def same_value(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))
    return a == b


def differences(spark_df, folder: str, sql: str, limit: int = 5) -> list[str]:
    """Human-readable differences between a Spark result and the SQL result."""
    names, expected = duckdb_rows(folder, sql)
    if names != spark_df.columns:
        return [f"columns differ: spark {spark_df.columns} sql {names}"]
    got = sorted((tuple(normal(v) for v in r) for r in spark_df.collect()), key=sort_key)
    want = sorted((tuple(normal(v) for v in r) for r in expected), key=sort_key)
    out = []
    if len(got) != len(want):
        out.append(f"row counts differ: spark {len(got)} sql {len(want)}")
    for g, w in zip(got, want):
        if not all(same_value(a, b) for a, b in zip(g, w)):
            out.append(f"spark {g} != sql {w}")
            if len(out) >= limit:
                break
    return out
