"""How many customers come back: cohorts by the month of the first order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.model import Tables


def customer_retention_cohorts(t: Tables) -> DataFrame:
    """Per first-order month and each later month with orders: the customers who ordered again, and their share.

    A month in which nobody of a cohort ordered has a row too.
    """
    known = t.store_orders.where(F.col("customer_id").isNotNull())
    # A customer has at most one entry per month, however many orders.
    active = known.select("customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    customers = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"), F.collect_list("month").alias("months"))
    per_month = (
        customers.select("cohort_month", F.explode("months").alias("order_month"))
        .groupBy("cohort_month", "order_month")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    # One row per pair of months from here on.
    sizes = per_month.where("cohort_month = order_month").select("cohort_month", F.col("customers").alias("cohort_size"))
    last = known.select(F.trunc(F.max("order_date"), "month")).first()[0]
    later = F.sequence(F.add_months("cohort_month", 1), F.lit(last).cast("date"), F.expr("interval 1 month"))
    grid = sizes.where(F.col("cohort_month") < F.lit(last).cast("date")).select("*", F.explode(later).alias("order_month"))
    grid = grid.join(per_month.select("order_month").distinct(), "order_month", "left_semi")
    returning = F.coalesce("customers", F.lit(0))
    return grid.join(per_month, ["cohort_month", "order_month"], "left").select(
        "cohort_month",
        "order_month",
        F.months_between("order_month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size",
        returning.alias("returning_customers"),
        (returning / F.col("cohort_size")).alias("share"),
    )
