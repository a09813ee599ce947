"""Helpers shared by the tests: DuckDB runs of the equivalent SQL and order-free comparison."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import Row


def duckdb_rows(sql: str, root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, Decimal):
        return ("num", v.normalize() if v == v else v)
    if isinstance(v, float):
        return ("num", Decimal(repr(v)).normalize())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return ("num", Decimal(v).normalize())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_multiset(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_rows(df, sql: str, root: str):
    cols, expected = duckdb_rows(sql, root)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = rows_multiset(df.collect())
    want = rows_multiset(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}"
    )
