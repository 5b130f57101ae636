"""Sales views and analytics over order lines: line values, order totals, brand and
store breakdowns, monthly activity, period comparisons and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeline.functions.columns import full_name, gross_value, int_sum, money_sum, net_value
from spokeline.model import Period, Tables
from spokeline.operators.lines import ITEM_COLUMNS, distinct_lines, lines_of, orders_before, orders_in_period, period_lines



def line_values(t: Tables) -> DataFrame:
    """Gross and net value of every distinct order line, used as given (negative or odd values too)."""
    lines = distinct_lines(t.order_items.select(*ITEM_COLUMNS))
    return lines.select(
        "order_id",
        "item_id",
        "product_id",
        gross_value().cast("decimal(21,2)").alias("gross_value"),
        net_value().cast("decimal(27,4)").alias("net_value"),
    )


def period_order_lines(t: Tables, period: Period) -> DataFrame:
    """Flat sales lines of the period: each distinct line of an in-period order with its
    product, brand, category and store attributes (null when the id is null or unknown)."""
    lines = period_lines(t, period, ("order_date", "customer_id", "store_id")).select(
        "order_id", "item_id", "order_date", "customer_id", "store_id", "product_id", "quantity", "list_price", "discount"
    )
    products = t.products.select("product_id", "product_name", "brand_id", "category_id")
    out = (
        lines.join(products, "product_id", "left")
        .join(t.brands, "brand_id", "left")
        .join(t.categories, "category_id", "left")
        .join(t.stores.select("store_id", "store_name"), "store_id", "left")
    )
    return out.select(
        "order_id",
        "item_id",
        "order_date",
        "customer_id",
        "store_id",
        "store_name",
        "product_id",
        "product_name",
        "brand_name",
        "category_name",
        "quantity",
        gross_value().cast("decimal(21,2)").alias("gross_value"),
        net_value().cast("decimal(27,4)").alias("net_value"),
    )


def order_totals(t: Tables) -> DataFrame:
    """One row per order: line count, units, gross and net value; orders with no line count 0 lines.

    Orders and lines meet in one shuffle on ``order_id``; the copy removal and
    the per-order aggregate reuse that partitioning.
    """
    orders = t.store_orders.select("order_id", "store_id", "customer_id", "order_date")
    rows = lines_of(orders, t.order_items.select(*ITEM_COLUMNS), how="left")
    return rows.groupBy("order_id", "store_id", "customer_id", "order_date").agg(
        F.count("item_id").cast("bigint").alias("lines"),
        int_sum("quantity").alias("units"),
        money_sum(gross_value(), 2).alias("gross_value"),
        money_sum(net_value(), 4).alias("net_value"),
    )


def orders_without_lines(t: Tables, period: Period) -> DataFrame:
    """In-period orders that have no order line at all."""
    orders = orders_in_period(t.store_orders, period).select("order_id", "store_id", "customer_id", "order_status", "order_date")
    return orders.join(t.order_items.select("order_id"), "order_id", "left_anti")


def brand_store_sales(t: Tables, period: Period) -> DataFrame:
    """Per brand and store in the period: lines, units, gross, net and discount given."""
    lines = period_lines(t, period, ("store_id",))
    lines = (
        lines.join(t.products.select("product_id", "brand_id"), "product_id")
        .join(t.brands, "brand_id")
        .join(t.stores.select("store_id", "store_name"), "store_id")
    )
    return lines.groupBy("brand_id", "brand_name", "store_id", "store_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        int_sum("quantity").alias("units"),
        money_sum(gross_value(), 2).alias("gross_value"),
        money_sum(net_value(), 4).alias("net_value"),
        money_sum(gross_value() - net_value(), 4).alias("discount_given"),
    )


def category_brand_rollup(t: Tables, period: Period) -> DataFrame:
    """Units and net sales by brand and category with subtotals per brand, per category and in total.

    One ``cube`` aggregate; ``grouping_id`` tells a rolled-up level from a null name.
    """
    lines = period_lines(t, period, ())
    lines = (
        lines.join(t.products.select("product_id", "brand_id", "category_id"), "product_id")
        .join(t.brands, "brand_id", "left")
        .join(t.categories, "category_id", "left")
    )
    cubed = lines.cube("brand_name", "category_name").agg(
        F.grouping_id().alias("gid"),
        int_sum("quantity").alias("units"),
        money_sum(net_value(), 4).alias("net_value"),
    )
    level = (
        F.when(F.col("gid") == 0, "brand_category")
        .when(F.col("gid") == 1, "brand")
        .when(F.col("gid") == 2, "category")
        .otherwise("total")
    )
    return cubed.select(level.alias("level"), "brand_name", "category_name", "units", "net_value")


def monthly_store_activity(t: Tables) -> DataFrame:
    """Per store and calendar month over all history: orders, distinct customers, units and net sales."""
    orders = t.store_orders.join(t.stores.select("store_id"), "store_id", "left_semi").select(
        "order_id", "store_id", "customer_id", F.trunc("order_date", "month").alias("month")
    )
    rows = lines_of(orders, t.order_items.select(*ITEM_COLUMNS), how="left")
    per_order = rows.groupBy("order_id", "store_id", "customer_id", "month").agg(
        F.sum("quantity").alias("units"), F.sum(net_value()).alias("net")
    )
    return per_order.groupBy("store_id", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("net").cast("decimal(38,4)").alias("net_sales"),
    )


def store_sales_period_over_period(t: Tables, period: Period) -> DataFrame:
    """Each store's net sales in the period beside the preceding period of the same length."""
    prev = period.previous()
    span = Period(prev.start, period.end)
    lines = period_lines(t, span, ("order_date", "store_id"))
    per_store = lines.groupBy("store_id").agg(
        F.sum(F.when(period.contains("order_date"), net_value())).alias("cur"),
        F.sum(F.when(prev.contains("order_date"), net_value())).alias("prev"),
    )
    zero = F.lit(0).cast("decimal(38,4)")
    out = t.stores.select("store_id").join(per_store, "store_id", "left").select(
        "store_id",
        F.coalesce(F.col("cur").cast("decimal(38,4)"), zero).alias("net_sales"),
        F.coalesce(F.col("prev").cast("decimal(38,4)"), zero).alias("previous_net_sales"),
    )
    change = (F.col("net_sales") - F.col("previous_net_sales")).cast("decimal(38,4)")
    return out.select(
        "store_id",
        "net_sales",
        "previous_net_sales",
        change.alias("change"),
        F.when(F.col("previous_net_sales") == 0, F.lit(None).cast("double"))
        .otherwise(change.cast("double") / F.col("previous_net_sales").cast("double"))
        .alias("change_ratio"),
    )


def top_customers_per_store(t: Tables, period: Period, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest net sales at each store in the period, ties kept.

    The rank filter lets Spark limit each store's candidates on the map side
    before the window's shuffle, so a store with very many customers sends only
    its local leaders.
    """
    lines = period_lines(t, period, ("store_id", "customer_id")).where(F.col("customer_id").isNotNull())
    per_pair = lines.groupBy("store_id", "customer_id").agg(F.sum(net_value()).alias("net_sales")).where(
        F.col("net_sales").isNotNull()
    )
    w = Window.partitionBy("store_id").orderBy(F.col("net_sales").desc())
    top = per_pair.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)
    names = t.customers.select("customer_id", full_name().alias("customer_name"))
    return top.join(names, "customer_id", "left").select(
        "store_id",
        "customer_id",
        "customer_name",
        F.col("net_sales").cast("decimal(38,4)").alias("net_sales"),
        F.col("rank").cast("int").alias("rank"),
    )


def new_customers_by_store(t: Tables, period: Period) -> DataFrame:
    """Per store: in-period customers who never ordered before anywhere, versus returning ones."""
    pairs = (
        orders_in_period(t.store_orders, period)
        .where(F.col("customer_id").isNotNull())
        .select("store_id", "customer_id")
        .distinct()
    )
    prior = (
        orders_before(t.store_orders, period.start)
        .where(F.col("customer_id").isNotNull())
        .select("customer_id", F.lit(True).alias("returning"))
        .distinct()
    )
    per_store = (
        pairs.join(prior, "customer_id", "left")
        .groupBy("store_id")
        .agg(
            F.count(F.when(F.col("returning").isNull(), F.lit(1))).alias("new_customers"),
            F.count(F.when(F.col("returning"), F.lit(1))).alias("returning_customers"),
        )
    )
    return t.stores.select("store_id").join(per_store, "store_id", "left").select(
        "store_id",
        F.coalesce(F.col("new_customers"), F.lit(0)).cast("bigint").alias("new_customers"),
        F.coalesce(F.col("returning_customers"), F.lit(0)).cast("bigint").alias("returning_customers"),
    )
