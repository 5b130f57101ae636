"""Published monthly summaries kept current: only the files that a load changes are written again."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.model import Tables, month_starts
from spokeline.operators.stored import path_exists, store
from spokeline.plans.monthly import (
    customer_and_store_records,
    month_file_lines,
    new_product_records,
    orders_of_months,
    write_month_files,
)


def loaded_before(t: Tables, moment: _dt.datetime) -> Tables:
    """The tables as they were at ``moment``: orders and lines loaded before it."""
    loaded = F.col("loaded_at") < F.lit(moment)
    return t.replace(store_orders=t.store_orders.where(loaded), order_items=t.order_items.where(loaded))


def record_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(month, records_added, records_removed)`` of months whose records, ``(month, line)``, differ; repeats count."""
    both = old.select("month", "line", F.lit(-1).alias("n")).union(new.select("month", "line", F.lit(1)))
    per_line = both.groupBy("month", "line").agg(F.sum("n").alias("n")).where("n <> 0")
    return per_line.groupBy("month").agg(
        F.sum(F.greatest("n", F.lit(0))).alias("records_added"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("records_removed")
    )


def touched_months(t: Tables, since: _dt.datetime, months: list) -> list:
    """Months with orders that have arrived, or have got lines, since ``since``."""
    new = F.col("loaded_at") >= F.lit(since)
    arrived = t.store_orders.where(new).select("order_id").union(t.order_items.where(new).select("order_id"))
    orders = orders_of_months(t.store_orders, months).select("order_id", F.trunc("order_date", "month").alias("month"))
    return [r.month for r in orders.join(arrived, "order_id", "left_semi").select("month").distinct().collect()]


def refresh_changed_summaries(
    spark: SparkSession, t: Tables, since: _dt.datetime, until: _dt.datetime, first: str, last: str, folder: str
) -> DataFrame:
    """Bring the files ``YYYY-MM.xml`` in ``folder`` from the tables loaded before ``since`` to those loaded before ``until``.

    Returns a row per month whose records change; only its file is written, and replaced once the
    new one is complete. A load can change a month without orders of its own: a late earlier sale
    takes a product out of a later month. So new products are compared for all months, customers and
    stores only for those that the load touches or where new products differ. A month without a file gets one.
    """
    if since > until:
        raise ValueError(f"reversed load range {since} .. {until}")
    now = loaded_before(t, until)
    months = month_starts(first, last)
    files = {m: f"{folder.rstrip('/')}/{m:%Y-%m}.xml" for m in months}
    there = {m for m, path in files.items() if path_exists(spark, path)}

    def published(of: list, *tags: str) -> DataFrame:
        found = [files[m] for m in of if m in there]
        if not found:
            return spark.createDataFrame([], "month date, line string")
        return month_file_lines(spark, found).where(F.col("line").rlike(f"^<({'|'.join(tags)})>"))

    products = store(new_product_records(now, first, last), "new-product-records").rows
    moved = record_changes(published(months, "new_product"), products.select("month", F.col("xml").alias("line")))
    open_months = {r.month for r in moved.select("month").collect()} | set(touched_months(now, since, months)) | set(months) - there
    if not open_months:
        return spark.createDataFrame([], "month date, records_added bigint, records_removed bigint")
    suspects = sorted(open_months)
    records = products.where(F.col("month").isin(suspects)).unionByName(customer_and_store_records(now, suspects))
    records = store(records, "month-records").rows
    old = published(suspects, "customer", "new_product", "store")
    # Kept apart from the files, which are about to change.
    changes = store(record_changes(old, records.select("month", F.col("xml").alias("line"))), "month-changes").rows
    changed = sorted({r.month for r in changes.select("month").collect()} | set(months) - there)
    if changed:
        write_month_files(records.where(F.col("month").isin(changed)), changed, folder)
    return changes
