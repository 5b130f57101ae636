"""Tables maintained by merging daily loads instead of rescanning history.

A *load* holds the order and line rows whose ``loaded_at`` falls on one UTC day.
Merging it appends to three tables of a state folder::

    <state>/arrived_orders   orders, with the load day on which they were first seen
    <state>/arrived_lines    lines, likewise (as their earliest copy)
    <state>/deltas           what each load day changed in the result table

Days are merged in order, one or many at a time: every row carries its own load day,
so a backfill leaves the same rows as one run per day. Any day can be merged again,
alone or with others, also after a run that stopped halfway: its arrivals are known by
then, and its changes are the rows already there, which count once.

A line counts on the day on which both it and its order have arrived; until then it
waits in ``arrived_lines``. Earlier state is stored in the order of its order ids and only
read near those of the load. The result table is the
sum (or min and max) of the deltas per key: a small aggregate over few rows per key.
"""

from __future__ import annotations

import datetime as _dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeline.functions.columns import net_value
from spokeline.model import Tables, parse_day
from spokeline.operators.id_ranges import rows_near
from spokeline.operators.stored import path_exists

LINE_KEY = ["order_id", "item_id"]

ORDER_STATE = "order_id bigint, store_id bigint, customer_id bigint, order_date date, load_day date"
LINE_STATE = (
    "order_id bigint, item_id int, product_id bigint, quantity int, list_price decimal(10,2), "
    "discount decimal(4,2), load_day date"
)
SALE_DATE_DELTAS = "product_id bigint, first_sale_date date, last_sale_date date, load_day date"
SALES_DELTAS = (
    "store_id bigint, customer_id bigint, order_date date, orders bigint, joined_rows bigint, "
    "net_value decimal(38,4), load_day date"
)


def _read_state(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stored rows; none before the first run. A failing read is an error."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _arrive(rows: DataFrame, keys: list[str], path: str, schema: str, a: _dt.date, b: _dt.date) -> tuple[DataFrame, DataFrame]:
    """Store what arrives on the days ``a`` .. ``b`` for the first time; return earlier arrivals and these."""
    spark = rows.sparkSession
    days = (F.col("loaded_at") >= F.lit(a).cast("timestamp")) & (
        F.col("loaded_at") < F.lit(b + _dt.timedelta(days=1)).cast("timestamp")
    )
    stored = _read_state(spark, path, schema)
    values = [c for c in stored.columns if c not in (*keys, "load_day")]
    new = (
        rows.where(days)
        .groupBy(*keys)
        .agg(*[F.min_by(c, "loaded_at").alias(c) for c in values], F.to_date(F.min("loaded_at")).alias("load_day"))
    )
    first_seen = new.join(rows_near(stored, new).select(*keys), keys, "left_anti")
    first_seen.sortWithinPartitions("order_id").write.mode("append").parquet(path)
    stored = _read_state(spark, path, schema)
    return stored.where(F.col("load_day") < F.lit(a)), stored.where(F.col("load_day").between(F.lit(a), F.lit(b)))


class Merged(NamedTuple):
    lines: DataFrame  # lines matched to their orders by this run; load_day is the day of the match
    orders: DataFrame  # orders that arrived in this run
    begun: DataFrame  # order_id of earlier orders that had lines before this run


def merge_load(t: Tables, state: str, first_day: str | _dt.date, last_day: str | _dt.date | None = None) -> Merged:
    """Store the arrivals of the days ``first_day`` .. ``last_day`` and match lines to orders."""
    a = parse_day(first_day)
    b = parse_day(last_day) if last_day is not None else a
    if b < a:
        raise ValueError(f"reversed load range {a} .. {b}")
    old_orders, new_orders = _arrive(t.store_orders, ["order_id"], f"{state}/arrived_orders", ORDER_STATE, a, b)
    old_lines, new_lines = _arrive(t.order_items, LINE_KEY, f"{state}/arrived_lines", LINE_STATE, a, b)

    known = rows_near(old_orders, new_lines)
    waiting = rows_near(old_lines, new_orders)

    def match(lines: DataFrame, orders: DataFrame) -> DataFrame:
        both = lines.withColumnRenamed("load_day", "line_day").join(orders, "order_id")
        return both.withColumn("load_day", F.greatest("load_day", "line_day")).drop("line_day")

    lines = match(new_lines, known.unionByName(new_orders)).unionByName(match(waiting, new_orders))
    begun = rows_near(old_lines, new_lines).join(known.select("order_id"), "order_id", "left_semi")
    return Merged(lines, new_orders, begun.select("order_id").distinct())


def first_sale_dates_merge(t: Tables, state: str, first_day: str | _dt.date, last_day: str | _dt.date | None = None) -> None:
    """Merge loads into the first and last sale dates per product."""
    sold = merge_load(t, state, first_day, last_day).lines.where(F.col("product_id").isNotNull())
    delta = sold.groupBy("product_id", "load_day").agg(
        F.min("order_date").alias("first_sale_date"), F.max("order_date").alias("last_sale_date")
    )
    delta.write.mode("append").parquet(f"{state}/deltas")


def first_sale_dates(spark: SparkSession, state: str) -> DataFrame:
    """The maintained table: one row per product sold on a line whose order has arrived."""
    return (
        _read_state(spark, f"{state}/deltas", SALE_DATE_DELTAS)
        .groupBy("product_id")
        .agg(F.min("first_sale_date").alias("first_sale_date"), F.max("last_sale_date").alias("last_sale_date"))
    )


def store_customer_sales_merge(t: Tables, state: str, first_day: str | _dt.date, last_day: str | _dt.date | None = None) -> None:
    """Merge loads into net sales per store, customer and order day.

    An order counts as one joined row when it arrives. Its lines add one row each,
    less that first one on the day on which it gets its first lines.
    """
    merged = merge_load(t, state, first_day, last_day)
    keys = ["load_day", "store_id", "customer_id", "order_date"]
    per_order = merged.lines.groupBy("order_id", *keys).agg(F.count(F.lit(1)).alias("n"), F.sum(net_value()).alias("net"))
    per_order = per_order.join(merged.begun.withColumn("begun", F.lit(True)), "order_id", "left")
    first_lines = F.col("begun").isNull() & (F.col("load_day") == F.min("load_day").over(Window.partitionBy("order_id")))
    changes = per_order.select(
        *keys, F.lit(0).alias("orders"), (F.col("n") - first_lines.cast("int")).alias("joined_rows"), "net"
    ).unionByName(merged.orders.select(*keys, F.lit(1).alias("orders"), F.lit(1).alias("joined_rows"), F.lit(None).alias("net")))
    delta = changes.groupBy(*keys).agg(
        F.sum("orders").alias("orders"),
        F.sum("joined_rows").alias("joined_rows"),
        F.sum("net").cast("decimal(38,4)").alias("net_value"),
    )
    delta.write.mode("append").parquet(f"{state}/deltas")


def store_customer_day_sales(spark: SparkSession, state: str) -> DataFrame:
    """The maintained table: one row per store, customer and order day with at least one order."""
    return (
        _read_state(spark, f"{state}/deltas", SALES_DELTAS)
        .distinct()  # a day merged again has its changes more than once
        .groupBy("store_id", "customer_id", "order_date")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("joined_rows").alias("joined_rows"),
            F.sum("net_value").cast("decimal(38,4)").alias("net_value"),
        )
    )


def load_days(t: Tables) -> tuple[_dt.date, _dt.date] | None:
    """First and last UTC load day over both tables, or None if both are empty."""
    loaded = t.store_orders.select("loaded_at").union(t.order_items.select("loaded_at"))
    first, last = loaded.agg(F.to_date(F.min("loaded_at")), F.to_date(F.max("loaded_at"))).first()
    return (first, last) if first else None
