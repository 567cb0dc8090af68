"""Compare a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
from pyspark.sql import Row

TABLES = ["airlines", "flights", "flight_inserts", "reviews", "bookings", "seat_maps", "airport_weather"]


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, Row):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        if set(v.keys()) == {"key", "value"} and isinstance(v["key"], list):
            v = dict(zip(v["key"], v["value"]))
        return ("{}",) + tuple(sorted(((norm(k), norm(x)) for k, x in v.items()), key=repr))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def assert_matches(df, tables_dir: str, sql: str, ordered: bool = False):
    names, expected = duck_rows(tables_dir, sql)
    assert df.columns == names, (df.columns, names)
    got = [norm(tuple(r)) for r in df.collect()]
    want = [norm(tuple(r)) for r in expected]
    if not ordered:
        got.sort(key=repr)
        want.sort(key=repr)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
