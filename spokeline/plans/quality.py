"""Data quality jobs: validate lines and order headers, count broken references,
find orphaned lines and orders without lines, and measure late restatements."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.functions.columns import gross_value, money_sum, net_value
from spokeline.model import Period, Tables
from spokeline.operators.lines import LINE_KEY, orders_in_period

LINE_VALUE_COLUMNS = ["product_id", "quantity", "list_price", "discount"]


def _first_reason(rules: list[tuple[str, Column]]) -> Column:
    out = None
    for reason, failed in rules:
        out = F.when(failed, F.lit(reason)) if out is None else out.when(failed, F.lit(reason))
    return out


def classified_lines(t: Tables) -> DataFrame:
    """Every distinct line (earliest copy) with its extra copies and the first rule it breaks.

    Lines meet their order flag in one shuffle on ``order_id``; the copy
    collapse then reuses that partitioning. ``reason`` is null for a valid line.
    """
    has_order = t.store_orders.select("order_id", F.lit(True).alias("has_order"))
    joined = t.order_items.join(has_order, "order_id", "left")
    lines = joined.groupBy(*LINE_KEY, "has_order").agg(
        *[F.min_by(c, "loaded_at").alias(c) for c in LINE_VALUE_COLUMNS],
        F.min("loaded_at").alias("loaded_at"),
        (F.count(F.lit(1)) - 1).cast("bigint").alias("copies"),
    )
    known = t.products.select("product_id", F.lit(True).alias("known_product"))
    lines = lines.join(known, "product_id", "left")
    q, price, d = F.col("quantity"), F.col("list_price"), F.col("discount")
    reason = _first_reason(
        [
            ("unknown_order", F.col("has_order").isNull()),
            ("null_product", F.col("product_id").isNull()),
            ("unknown_product", F.col("known_product").isNull()),
            ("bad_quantity", q.isNull() | (q < 1)),
            ("null_price", price.isNull()),
            ("bad_discount", d.isNull() | (d < 0) | (d > 1)),
        ]
    )
    return lines.select(*LINE_KEY, *LINE_VALUE_COLUMNS, "loaded_at", "copies", reason.alias("reason"))


def clean_order_lines(t: Tables, folder: str) -> DataFrame:
    """Write the classified lines as two tables under ``folder`` and return them read back.

    ``<folder>/outcome=clean`` holds the valid lines, ``<folder>/outcome=quarantine``
    the rejected ones with their reason. Both come from a single pass over the
    line table, written once and partitioned by outcome; a rerun replaces the
    whole folder, never appends.
    """
    lines = classified_lines(t).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    lines.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("outcome").parquet(folder)
    spark = t.order_items.sparkSession
    return spark.read.parquet(folder).drop("outcome")


def write_invalid_orders(t: Tables, path: str) -> DataFrame:
    """Write the failing order headers, with reason, as a quarantine table; return it read back."""
    invalid_orders(t).write.mode("overwrite").parquet(path)
    return t.store_orders.sparkSession.read.parquet(path)


def invalid_orders(t: Tables) -> DataFrame:
    """Order headers that break a rule, each with the first failing reason."""
    o = t.store_orders.select("order_id", "store_id", "customer_id", "staff_id", "order_status", "order_date", "shipped_date")
    o = (
        o.join(t.stores.select("store_id", F.lit(True).alias("known_store")), "store_id", "left")
        .join(t.customers.select("customer_id", F.lit(True).alias("known_customer")), "customer_id", "left")
        .join(t.staffs.select("staff_id", F.lit(True).alias("known_staff")), "staff_id", "left")
    )
    status, shipped = F.col("order_status"), F.col("shipped_date")
    reason = _first_reason(
        [
            ("unknown_store", F.col("known_store").isNull()),
            ("unknown_customer", F.col("customer_id").isNotNull() & F.col("known_customer").isNull()),
            ("unknown_staff", F.col("staff_id").isNotNull() & F.col("known_staff").isNull()),
            ("bad_status", status.isNull() | (status < 1) | (status > 4)),
            ("shipped_before_ordered", shipped.isNotNull() & (shipped < F.col("order_date"))),
            ("shipped_not_completed", shipped.isNotNull() & (status != 4)),
        ]
    )
    return o.select("order_id", reason.alias("reason")).where(F.col("reason").isNotNull())


# Foreign-key links: (child table, child column, parent table, parent column).
LINKS = [
    ("store_orders", "customer_id", "customers", "customer_id"),
    ("store_orders", "store_id", "stores", "store_id"),
    ("store_orders", "staff_id", "staffs", "staff_id"),
    ("staffs", "store_id", "stores", "store_id"),
    ("staffs", "manager_id", "staffs", "staff_id"),
    ("order_items", "order_id", "store_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("products", "brand_id", "brands", "brand_id"),
    ("products", "category_id", "categories", "category_id"),
]


def referential_integrity_report(t: Tables) -> DataFrame:
    """Null and dangling references for each foreign-key link between the eight tables.

    Child values are counted first (one row per distinct value), so a hot value
    such as a shared account or a best-selling product is a single row by the
    time it meets the parent keys.
    """
    frames = t.by_name()
    out = None
    for child, ccol, parent, pcol in LINKS:
        values = frames[child].groupBy(F.col(ccol).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        keys = frames[parent].select(F.col(pcol).alias("v")).where(F.col("v").isNotNull()).distinct()
        keys = keys.withColumn("found", F.lit(True))
        flagged = values.join(keys, "v", "left")
        dangling = F.col("v").isNotNull() & F.col("found").isNull()
        row = flagged.agg(
            F.lit(f"{child}.{ccol}").alias("child"),
            F.lit(f"{parent}.{pcol}").alias("parent"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("child_rows"),
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_refs"),
            F.coalesce(F.sum(F.when(dangling, F.col("n"))), F.lit(0)).cast("bigint").alias("dangling_rows"),
            F.count(F.when(dangling, F.lit(1))).cast("bigint").alias("dangling_values"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def orphan_order_lines(t: Tables) -> DataFrame:
    """Lines whose order header never arrived, one row per missing order."""
    orphans = t.order_items.join(t.store_orders.select("order_id"), "order_id", "left_anti")
    per_line = orphans.groupBy(*LINE_KEY).agg(
        F.min_by("quantity", "loaded_at").alias("quantity"),
        F.min_by("list_price", "loaded_at").alias("list_price"),
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per_line.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.min("loaded_at").alias("first_loaded_at"),
        money_sum(gross_value(), 2).alias("gross_value"),
    )


def late_line_restatement(t: Tables, period: Period, cutoff: _dt.datetime | None = None) -> DataFrame:
    """Per store: net sales of the period as known at ``cutoff`` versus with every late row included.

    ``cutoff`` defaults to 00:00 UTC two days after the period's end. A line was
    known at the cutoff if its earliest copy and its order were both loaded by then.
    """
    if cutoff is None:
        cutoff = _dt.datetime.combine(period.end + _dt.timedelta(days=2), _dt.time(0, 0), tzinfo=_dt.timezone.utc)
    orders = orders_in_period(t.store_orders, period).select(
        "order_id", "store_id", F.col("loaded_at").alias("order_loaded_at")
    )
    items = t.order_items.select(*LINE_KEY, "quantity", "list_price", "discount", "loaded_at")
    joined = orders.join(items, "order_id")
    lines = joined.groupBy(*LINE_KEY, "store_id", "order_loaded_at").agg(
        F.min_by("quantity", "loaded_at").alias("quantity"),
        F.min_by("list_price", "loaded_at").alias("list_price"),
        F.min_by("discount", "loaded_at").alias("discount"),
        F.min("loaded_at").alias("loaded_at"),
    )
    cut = F.lit(cutoff).cast("timestamp")
    known = (F.col("loaded_at") <= cut) & (F.col("order_loaded_at") <= cut)
    per_store = lines.groupBy("store_id").agg(
        F.sum(F.when(known, net_value())).alias("at_cutoff"),
        F.sum(net_value()).alias("final"),
        F.count(F.when(~known, F.lit(1))).alias("late_lines"),
    )
    zero = F.lit(0).cast("decimal(38,4)")
    out = t.stores.select("store_id").join(per_store, "store_id", "left").select(
        "store_id",
        F.coalesce(F.col("at_cutoff").cast("decimal(38,4)"), zero).alias("net_at_cutoff"),
        F.coalesce(F.col("final").cast("decimal(38,4)"), zero).alias("net_final"),
        F.coalesce(F.col("late_lines"), F.lit(0)).cast("bigint").alias("late_lines"),
    )
    return out.withColumn("restated", F.col("net_final") != F.col("net_at_cutoff"))
