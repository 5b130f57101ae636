"""Comparison helpers: rows compared as multisets with numbers compared by value."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", format(v.normalize(), "f"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", format(decimal.Decimal(v).normalize(), "f"))
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 9))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", v)


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(actual, expected, label=""):
    a, e = normalise(actual), normalise(expected)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(
            f"{label}: {sum(a.values())} rows vs {sum(e.values())} expected\n"
            f"missing (first 5): {missing}\nunexpected (first 5): {extra}"
        )


def duckdb_rows(root: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("customers", "store_orders", "order_items", "products", "brands", "categories", "stores", "staffs"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()
