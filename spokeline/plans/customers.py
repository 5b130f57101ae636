"""Customer reporting: what each customer bought per brand in a period.

The corrected report groups by ``customer_id`` and brand. The compatible report
reproduces the original query: its line join compares a line's order id with
itself, so every in-period order of a customer identity pairs with every line
of all time, and customers are grouped by name and address. Its numbers follow
closed forms (``N * L`` and ``N * G``), so the fan-out is never materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.functions.columns import customer_address, full_name, gross_value, int_sum, money_sum
from spokeline.model import Period, Tables
from spokeline.operators.lines import distinct_lines, orders_in_period, period_lines, with_brand

IDENTITY = ["first_name", "last_name", "street", "city", "state", "zip_code"]
ADDRESS = ["street", "city", "state", "zip_code"]


def customer_profiles(t: Tables) -> DataFrame:
    """Each customer's display name and nested postal address as the reports print them."""
    return t.customers.select("customer_id", full_name().alias("full_name"), customer_address().alias("address"))


def customer_brand_report(t: Tables, period: Period) -> DataFrame:
    """Per customer and brand: units bought and gross value of in-period orders.

    Lines are summed per ``(customer_id, brand_name)`` before the customer's name
    and address are joined, so a customer with very many orders (the shared
    walk-in account) is one pre-aggregated row by the time it meets the
    customer table.
    """
    lines = period_lines(t, period, ("customer_id",)).where(F.col("customer_id").isNotNull())
    lines = with_brand(lines.select("customer_id", "product_id", "quantity", "list_price"), t)
    totals = lines.groupBy("customer_id", "brand_name").agg(
        int_sum("quantity").alias("bicycles_purchased"),
        money_sum(gross_value(), 2).alias("order_value"),
    )
    people = t.customers.select("customer_id", full_name().alias("full_name"), *ADDRESS)
    return totals.join(people, "customer_id").select(
        "customer_id", "full_name", *ADDRESS, "brand_name", "bicycles_purchased", "order_value"
    )


def customer_order_counts(t: Tables, period: Period) -> DataFrame:
    """In-period orders per customer identity (name and address), as the original report groups them.

    Orders are first counted per ``customer_id`` (a partial aggregate absorbs a
    hot account), then the per-id counts are folded by identity. Nulls group
    together; text is compared exactly.
    """
    return identity_order_counts(orders_in_period(t.store_orders, period), t)


def identity_order_counts(orders: DataFrame, t: Tables, by: tuple[str, ...] = ()) -> DataFrame:
    """The given orders per customer identity; ``by`` names columns of the orders, such as the month, to count apart."""
    per_id = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id", *by).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_id.join(t.customers.select("customer_id", *IDENTITY), "customer_id")
        .groupBy(*by, *IDENTITY)
        .agg(
            F.sum("n").cast("bigint").alias("order_count"),
            F.count(F.lit(1)).cast("bigint").alias("customer_ids"),
        )
    )


def brand_line_totals(t: Tables) -> DataFrame:
    """All-time line count, units and gross value per brand name, over every distinct line.

    Lines need not belong to a known order; product and brand match by id.
    """
    lines = distinct_lines(t.order_items.select("order_id", "item_id", "product_id", "quantity", "list_price", "loaded_at"))
    # One row per product meets the catalogue, however often the product was sold.
    products = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"), F.sum(gross_value()).alias("gross")
    )
    return (
        with_brand(products, t)
        .groupBy("brand_name")
        .agg(
            F.sum("lines").cast("bigint").alias("line_count"),
            int_sum("quantity").alias("units"),
            money_sum(F.col("gross"), 2).alias("gross_value"),
        )
    )


def customer_brand_report_compat(t: Tables, period: Period) -> DataFrame:
    """The customer report as the original query computes it.

    For a customer identity with ``N`` in-period orders and a brand with ``L``
    lines and gross value ``G`` over all time: ``bicycles_purchased = N * L`` and
    ``order_value = N * G``. The result is, by definition, one row for every
    pair of identity and brand; the brand side is the per-brand aggregate.
    """
    return brand_report_compat(customer_order_counts(t, period), t)


def brand_report_compat(counts: DataFrame, t: Tables, by: tuple[str, ...] = ()) -> DataFrame:
    """The compatible report's rows for the orders counted per identity, and per ``by``."""
    groups = counts.select(*by, *IDENTITY, F.col("order_count").alias("n_orders"))
    brands = brand_line_totals(t).where(F.col("line_count") > 0)
    pairs = groups.crossJoin(F.broadcast(brands))  # a row per brand name, which sales don't add to
    return pairs.select(
        *by,
        full_name().alias("full_name"),
        *ADDRESS,
        "brand_name",
        (F.col("n_orders") * F.col("line_count")).cast("bigint").alias("bicycles_purchased"),
        (F.col("n_orders").cast("decimal(20,0)") * F.col("gross_value")).cast("decimal(38,2)").alias("order_value"),
    )


def customer_name_address_groups(t: Tables) -> DataFrame:
    """Customer records the original report would merge: two or more ids with the same name and address."""
    return (
        t.customers.groupBy(*IDENTITY)
        .agg(F.sort_array(F.collect_list("customer_id")).alias("ids"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
        .select(*IDENTITY, "ids")
    )


def monthly_customer_brand_totals(t: Tables, by: tuple[str, ...] = ()) -> DataFrame:
    """The corrected customer report per calendar month over all history, without names.

    ``by`` names columns of the orders, such as the store, to total apart.
    """
    orders = t.store_orders.where(F.col("customer_id").isNotNull()).select(
        "order_id", "customer_id", F.trunc("order_date", "month").alias("month"), *by
    )
    from spokeline.operators.lines import lines_of

    lines = lines_of(orders, t.order_items.select("order_id", "item_id", "product_id", "quantity", "list_price", "loaded_at"))
    lines = lines.join(t.customers.select("customer_id"), "customer_id", "left_semi")
    return (
        with_brand(lines, t)
        .groupBy("customer_id", "brand_name", "month", *by)
        .agg(int_sum("quantity").alias("bicycles_purchased"), money_sum(gross_value(), 2).alias("order_value"))
    )
