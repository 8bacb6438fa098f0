"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

FEED_TABLES = ["customer_feed", "address_feed", "product_feed", "order_feed", "order_line_feed",
               "product_likes"]


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in FEED_TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, bool):
        return ("1bool", v)
    if isinstance(v, (int, decimal.Decimal)) and not isinstance(v, bool):
        return ("2num", float(v), str(decimal.Decimal(v).normalize()) if isinstance(
            v, decimal.Decimal) else str(v))
    if isinstance(v, float):
        return ("2num", v, None)
    if isinstance(v, dt.datetime):
        return ("3ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("4date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("5list", tuple(_norm(x) for x in v))
    return ("6str", str(v))


def _key(row):
    out = []
    for x in row:
        if x[0] == "2num":
            out.append(("2num", round(x[1], 6)))
        else:
            out.append(x)
    return tuple(out)


def _close(a, b, rel: float) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "2num":
        if a[1] == b[1]:
            return True
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    if a[0] == "5list":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same_rows(spark_rows, spark_cols, duck_rows, duck_cols, rel: float = 1e-9):
    assert [c.lower() for c in spark_cols] == [c.lower() for c in duck_cols], (spark_cols, duck_cols)
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert all(_close(p, q, rel) for p, q in zip(x, y)), f"row {i} differs:\n{x}\n{y}"
