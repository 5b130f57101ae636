"""Filters, joins and line handling shared by the reports.

A line is identified by ``(order_id, item_id)``. Copies of a line agree in every
column except ``loaded_at``, so a report takes each line once. The line a report uses is the earliest-loaded copy. Where lines are joined to
their orders, the copies are dropped after the join: the join has already
hash-partitioned the rows by ``order_id``, which also satisfies the
``(order_id, item_id)`` grouping, so the de-duplication adds no shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.model import Period, Tables

LINE_KEY = ["order_id", "item_id"]
ITEM_COLUMNS = ["order_id", "item_id", "product_id", "quantity", "list_price", "discount", "loaded_at"]


def orders_in_period(orders: DataFrame, period: Period) -> DataFrame:
    """Orders with ``start <= order_date <= end``; every status is kept."""
    return orders.where(period.contains("order_date"))


def orders_before(orders: DataFrame, day: _dt.date) -> DataFrame:
    """Orders dated strictly before ``day``."""
    return orders.where(F.col("order_date") < F.lit(day))


def _earliest(df: DataFrame, keys: list[str], line_columns: list[str]) -> list:
    """Aggregates picking each line column from the earliest-loaded copy.

    Copies loaded at the same instant agree in every column, so a tie picks
    the same values whichever copy wins. One ``min_by`` per column keeps the
    aggregation buffer fixed-width, so Spark uses its hash aggregate.
    """
    return [F.min_by(c, "loaded_at").alias(c) for c in line_columns]


def distinct_lines(items: DataFrame) -> DataFrame:
    """Each line once, as its earliest-loaded copy (without ``loaded_at``)."""
    line_columns = [c for c in items.columns if c not in (*LINE_KEY, "loaded_at")]
    if "loaded_at" not in items.columns:
        return items.dropDuplicates(LINE_KEY)
    return items.groupBy(*LINE_KEY).agg(*_earliest(items, LINE_KEY, line_columns))


def lines_of(orders: DataFrame, items: DataFrame, how: str = "inner") -> DataFrame:
    """Lines of the given orders, each once as its earliest-loaded copy.

    ``orders`` must hold ``order_id`` once per order. With ``how="left"`` an
    order with no line keeps one row whose line columns are null. The result
    has the order columns, ``item_id`` and the line columns (no ``loaded_at``).
    """
    if "loaded_at" in orders.columns:
        orders = orders.drop("loaded_at")
    order_columns = [c for c in orders.columns if c != "order_id"]
    line_columns = [c for c in items.columns if c not in (*LINE_KEY, "loaded_at")]
    joined = orders.join(items, "order_id", how)
    # The order columns depend on order_id alone; grouping by them too costs
    # nothing, and the join's partitioning on order_id already satisfies it.
    return joined.groupBy("order_id", "item_id", *order_columns).agg(*_earliest(joined, LINE_KEY, line_columns))


def period_lines(t: Tables, period: Period, order_columns: tuple[str, ...] = ("order_date", "customer_id", "store_id")) -> DataFrame:
    """Lines of orders dated in the period, each once, with the requested order columns."""
    orders = orders_in_period(t.store_orders, period).select("order_id", *order_columns)
    return lines_of(orders, t.order_items.select(*ITEM_COLUMNS))


def with_brand(lines: DataFrame, t: Tables, how: str = "inner") -> DataFrame:
    """Adds the product's ``brand_id`` and ``brand_name`` (and ``category_id``)."""
    products = t.products.select("product_id", "product_name", "brand_id", "category_id")
    out = lines.join(products, "product_id", how)
    return out.join(t.brands, "brand_id", how)


def with_category(lines: DataFrame, t: Tables, how: str = "inner") -> DataFrame:
    return lines.join(t.categories, "category_id", how)


def with_store_name(df: DataFrame, t: Tables, how: str = "inner") -> DataFrame:
    return df.join(t.stores.select("store_id", "store_name"), "store_id", how)
