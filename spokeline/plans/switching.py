"""Which brand customers buy next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeline.model import Tables
from spokeline.operators.lines import lines_of, with_brand


def brand_switching(t: Tables) -> DataFrame:
    """Steps from each brand of a customer's purchase day to each brand of their next one.

    ``share`` is a step's part of all steps from its brand. Brands are told apart by name.
    """
    orders = t.store_orders.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id", "order_date")
    lines = lines_of(orders, t.order_items.select("order_id", "item_id", "product_id", "loaded_at"))
    # One row per customer and day, so even the busiest account has no more rows than the calendar.
    days = with_brand(lines, t).groupBy("customer_id", "order_date").agg(F.collect_set("brand_name").alias("brands"))
    following = F.lead("brands").over(Window.partitionBy("customer_id").orderBy("order_date"))
    pairs = (
        days.select("customer_id", F.col("brands").alias("from_brands"), following.alias("to_brands"))
        .where(F.col("to_brands").isNotNull())
        .select("customer_id", "to_brands", F.explode("from_brands").alias("from_brand"))
        .select("customer_id", "from_brand", F.explode("to_brands").alias("to_brand"))
    )
    per_customer = pairs.groupBy("customer_id", "from_brand", "to_brand").agg(F.count(F.lit(1)).alias("steps"))
    steps = per_customer.groupBy("from_brand", "to_brand").agg(
        F.sum("steps").alias("steps"), F.count(F.lit(1)).alias("customers")
    )
    all_steps = F.sum("steps").over(Window.partitionBy("from_brand"))
    return steps.withColumn("share", F.col("steps") / all_steps)
