"""Compare a Spark result with a DuckDB run of the query's reference SQL.

Both sides become lists of normalised tuples (timestamps as naive UTC,
floats rounded, arrays and structs as tuples) and are compared as multisets,
so row order never matters.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb


def duck_connection(tables_dir: str, names) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in names:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, digits)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def spark_rows(df, digits: int = 6):
    return [tuple(_norm(x, digits) for x in row) for row in df.collect()]


def duck_rows(con, sql: str, digits: int = 6):
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(x, digits) for x in row) for row in rel.fetchall()]


def assert_same(df, con, sql: str, digits: int = 6) -> None:
    cols, expected = duck_rows(con, sql, digits)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = spark_rows(df, digits)
    missing = Counter(expected) - Counter(got)
    extra = Counter(got) - Counter(expected)
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(expected)} expected; "
        f"missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}")


def smallest_reachable(links) -> dict:
    """Each linked item with the smallest one that it reaches, by plain union-find."""
    root: dict = {}

    def top(item):
        while root.setdefault(item, item) != item:
            item = root[item]
        return item

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        root[high] = low
    return {item: top(item) for item in root}
