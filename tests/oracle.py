"""Compare a Spark result with the rows of a SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("member", "sales_order", "order_item", "commodity", "coupon", "coupon_claim",
          "delivery", "feedback", "behavior", "search_log", "coupon_order", "shop_order", "shop", "member_addr")


def duck_rows(source_dir: str, sql: str, tables=TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(df, source_dir: str, sql: str):
    cols, expected = duck_rows(source_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = normalized(df.collect())
    exp = normalized(expected)
    assert len(got) == len(exp), (len(got), len(exp))
    diff = [(a, b) for a, b in zip(got, exp) if a != b]
    assert not diff, diff[:5]
