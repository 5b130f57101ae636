"""Orders waiting to be shipped."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeline.model import Period, Tables


def _waits(orders: DataFrame, period: Period) -> DataFrame:
    """``(store_id, order_date, first, last, late)``: the days an order waits, and the first on which it is overdue.

    Days are cut to the period. Rejected orders never wait, nor do completed ones without a shipping date.
    """
    done = (F.col("order_status") == 3) | ((F.col("order_status") == 4) & F.col("shipped_date").isNull())
    first = F.greatest("order_date", period.start_lit())
    return (
        orders.where((F.col("order_date") <= period.end_lit()) & ~F.coalesce(done, F.lit(False)))
        .select(
            "store_id",
            "order_date",
            first.alias("first"),
            F.least(F.date_sub("shipped_date", 1), period.end_lit()).alias("last"),
            F.when(F.col("required_date").isNotNull(), F.greatest(first, F.date_add("required_date", 1))).alias("late"),
        )
        .where("first <= last")
    )


def _changes(waits: DataFrame) -> DataFrame:
    """Per store and day: how many orders begin less how many end waiting, and the same for overdue ones."""
    after = F.date_add("last", 1)

    def change(day, opened: int, overdue: int):
        return F.struct(day.alias("day"), F.lit(opened).alias("opened"), F.lit(overdue).alias("overdue"))

    is_late = F.col("late") <= F.col("last")
    changes = F.when(
        is_late, F.array(change(F.col("first"), 1, 0), change(F.col("late"), 0, 1), change(after, -1, -1))
    ).otherwise(F.array(change(F.col("first"), 1, 0), change(after, -1, 0)))
    return (
        waits.select("store_id", F.explode(changes).alias("c"))
        .groupBy("store_id", F.col("c.day").alias("day"))
        .agg(F.sum("c.opened").alias("opened"), F.sum("c.overdue").alias("overdue"))
    )


def _oldest(waits: DataFrame) -> DataFrame:
    """Per store and day the earliest order date among the waiting orders.

    An order date is the oldest on the days that it reaches and no earlier order date does, so each
    day is listed once per store.
    """
    reach = waits.groupBy("store_id", "order_date").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    earlier = Window.partitionBy("store_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.greatest("first", F.date_add(F.max("last").over(earlier), 1))
    own = reach.withColumn("begin", begin).where("begin <= last")
    return own.select(
        "store_id", F.explode(F.sequence("begin", "last")).alias("day"), F.col("order_date").alias("oldest_order_date")
    )


def open_order_backlog(t: Tables, period: Period) -> DataFrame:
    """Per store and day of the period: orders waiting to be shipped at its end, and those of them overdue.

    Orders are reduced to changes per store and day; the running sums go over days, not orders.
    """
    waits = _waits(t.store_orders, period)
    days = F.sequence(period.start_lit(), period.end_lit(), F.expr("interval 1 day"))
    grid = t.stores.select("store_id", F.explode(days).alias("day"))
    so_far = Window.partitionBy("store_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    rows = grid.join(_changes(waits), ["store_id", "day"], "left").join(_oldest(waits), ["store_id", "day"], "left")
    return rows.select(
        "store_id",
        "day",
        F.coalesce(F.sum("opened").over(so_far), F.lit(0)).alias("open_orders"),
        F.coalesce(F.sum("overdue").over(so_far), F.lit(0)).alias("overdue_orders"),
        "oldest_order_date",
    )
