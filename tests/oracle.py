"""Compare a Spark query with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(tuple(v), digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def compare(spark_rows, duck_rows, digits: int = 6, rel: float = 1e-9):
    """Return a list of mismatch descriptions (empty when the multisets agree)."""
    a = sorted((tuple(_norm(x, digits) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x, digits) for x in r) for r in duck_rows), key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    for ra, rb in zip(a, b):
        if ra != rb:
            if len(ra) == len(rb) and all(
                    x == y or (isinstance(x, float) and isinstance(y, float)
                               and abs(x - y) <= max(rel * max(abs(x), abs(y)), 2.5 * 10 ** -digits))
                    for x, y in zip(ra, rb)):
                continue
            problems.append(f"spark {ra} != duckdb {rb}")
            if len(problems) > 5:
                break
    return problems


def check(spark_df, root: str, sql: str, digits: int = 6):
    con = duck(root)
    cols = spark_df.columns
    duck_rows = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    return compare(spark_df.collect(), duck_rows, digits)
