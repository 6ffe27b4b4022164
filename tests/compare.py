"""Run reference SQL in DuckDB over a folder of Parquet tables and compare
its rows with a Spark DataFrame as multisets."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, Decimal):
        return ("n", str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", v)
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("x", bytes(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return ("s", str(v))


def _sortable(x):
    if x is None:
        return (0, "")
    if x[0] == "f":
        return (1, f"f{x[1]:.6g}")
    if x[0] == "l":
        return (1, repr(tuple(_sortable(y) for y in x[1])))
    return (1, repr(x))


def _key(row):
    return tuple(_sortable(x) for x in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-12)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_same(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def normalized(rows) -> list:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def _instant_to_utc(v):
    """PySpark returns TIMESTAMP values as naive datetimes in the process's
    local zone; turn them into naive UTC (TIMESTAMP_NTZ values stay as they are)."""
    if isinstance(v, dt.datetime) and v.tzinfo is None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def spark_rows(df) -> list:
    from pyspark.sql.types import TimestampType

    instants = [isinstance(f.dataType, TimestampType) for f in df.schema.fields]
    rows = [tuple(_instant_to_utc(v) if is_ts else v for v, is_ts in zip(r, instants)) for r in df.collect()]
    return normalized(rows)


def duck_rows(con, sql: str) -> list:
    return normalized(con.execute(sql).fetchall())


def assert_same_rows(df, con, sql: str) -> None:
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        same = len(g) == len(w) and all(_same(x, y) for x, y in zip(g, w))
        assert same, f"first difference:\n spark {g}\n  duck {w}"
