"""Data model: the eight source tables, their declared schemas, and the report period.

The shop system exports eight flat tables. ``order_items`` is the fact table; it
has no single-column key and may hold copies of a line (same ``order_id`` and
``item_id``) that differ only in ``loaded_at``. Every other table has a one-column
key that is unique and never null.
"""

from __future__ import annotations

import datetime as _dt
import re
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Declared column types of each source table, in stored column order.
TABLE_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "customers": [
        ("customer_id", "bigint"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("phone", "string"),
        ("email", "string"),
        ("street", "string"),
        ("city", "string"),
        ("state", "string"),
        ("zip_code", "string"),
        ("created_at", "timestamp"),
    ],
    "store_orders": [
        ("order_id", "bigint"),
        ("customer_id", "bigint"),
        ("store_id", "bigint"),
        ("staff_id", "bigint"),
        ("order_status", "tinyint"),
        ("order_date", "date"),
        ("required_date", "date"),
        ("shipped_date", "date"),
        ("loaded_at", "timestamp"),
    ],
    "order_items": [
        ("order_id", "bigint"),
        ("item_id", "int"),
        ("product_id", "bigint"),
        ("quantity", "int"),
        ("list_price", "decimal(10,2)"),
        ("discount", "decimal(4,2)"),
        ("loaded_at", "timestamp"),
    ],
    "products": [
        ("product_id", "bigint"),
        ("product_name", "string"),
        ("brand_id", "bigint"),
        ("category_id", "bigint"),
        ("model_year", "smallint"),
        ("list_price", "decimal(10,2)"),
    ],
    "brands": [("brand_id", "bigint"), ("brand_name", "string")],
    "categories": [("category_id", "bigint"), ("category_name", "string")],
    "stores": [
        ("store_id", "bigint"),
        ("store_name", "string"),
        ("city", "string"),
        ("state", "string"),
        ("zip_code", "string"),
    ],
    "staffs": [
        ("staff_id", "bigint"),
        ("store_id", "bigint"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("email", "string"),
        ("active", "boolean"),
        ("manager_id", "bigint"),
        ("hired_on", "date"),
    ],
}

# Key columns per table. A line is identified by its order and its number in it.
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id",),
    "store_orders": ("order_id",),
    "order_items": ("order_id", "item_id"),
    "products": ("product_id",),
    "brands": ("brand_id",),
    "categories": ("category_id",),
    "stores": ("store_id",),
    "staffs": ("staff_id",),
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLE_SCHEMAS)


@dataclass(frozen=True)
class Tables:
    """The eight source tables as DataFrames with their declared schemas."""

    customers: DataFrame
    store_orders: DataFrame
    order_items: DataFrame
    products: DataFrame
    brands: DataFrame
    categories: DataFrame
    stores: DataFrame
    staffs: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def replace(self, **frames: DataFrame) -> "Tables":
        current = self.by_name()
        current.update(frames)
        return Tables(**current)


_ISO_DAY = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def parse_day(value: str | _dt.date) -> _dt.date:
    """Parse a ``YYYY-MM-DD`` day strictly; anything else raises ``ValueError``."""
    if isinstance(value, _dt.datetime):
        raise ValueError(f"expected a date, got a timestamp: {value!r}")
    if isinstance(value, _dt.date):
        return value
    if not isinstance(value, str) or not _ISO_DAY.match(value):
        raise ValueError(f"malformed day {value!r}; expected YYYY-MM-DD")
    try:
        return _dt.date.fromisoformat(value)
    except ValueError as exc:
        raise ValueError(f"malformed day {value!r}: {exc}") from None


@dataclass(frozen=True)
class Period:
    """An inclusive range of order days, validated on construction."""

    start: _dt.date
    end: _dt.date

    def __init__(self, start: str | _dt.date, end: str | _dt.date):
        s, e = parse_day(start), parse_day(end)
        if s > e:
            raise ValueError(f"reversed period: start {s} is after end {e}")
        object.__setattr__(self, "start", s)
        object.__setattr__(self, "end", e)

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    def start_lit(self) -> Column:
        return F.lit(self.start)

    def end_lit(self) -> Column:
        return F.lit(self.end)

    def contains(self, day: Column | str) -> Column:
        """``start <= day <= end`` as a predicate Catalyst can push into the scan."""
        c = F.col(day) if isinstance(day, str) else day
        return (c >= self.start_lit()) & (c <= self.end_lit())

    def previous(self) -> "Period":
        """The period of equal length that ends the day before this one starts."""
        end = self.start - _dt.timedelta(days=1)
        return Period(end - _dt.timedelta(days=self.days - 1), end)

    def iso(self) -> tuple[str, str]:
        return self.start.isoformat(), self.end.isoformat()


DEFAULT_PERIOD = ("2021-03-01", "2021-05-31")


def as_period(start: str | _dt.date | Period | None = None, end: str | _dt.date | None = None) -> Period:
    """Build a Period from arguments, falling back to the default reporting quarter."""
    if isinstance(start, Period):
        return start
    if start is None and end is None:
        return Period(*DEFAULT_PERIOD)
    if start is None or end is None:
        raise ValueError("both start and end are required")
    return Period(start, end)


def month_starts(first: str, last: str) -> list[_dt.date]:
    """First days of the calendar months from ``first`` to ``last`` (``YYYY-MM``), inclusive."""
    pattern = re.compile(r"^\d{4}-\d{2}$")
    for m in (first, last):
        if not isinstance(m, str) or not pattern.match(m):
            raise ValueError(f"malformed month {m!r}; expected YYYY-MM")
    a = parse_day(first + "-01")
    b = parse_day(last + "-01")
    if a > b:
        raise ValueError(f"reversed month range {first} .. {last}")
    out = []
    y, m = a.year, a.month
    while (y, m) <= (b.year, b.month):
        out.append(_dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def month_period(first_day: _dt.date) -> Period:
    nxt = _dt.date(first_day.year + 1, 1, 1) if first_day.month == 12 else _dt.date(first_day.year, first_day.month + 1, 1)
    return Period(first_day, nxt - _dt.timedelta(days=1))
