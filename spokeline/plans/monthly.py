"""Reports run for every calendar month of a range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.functions.xml import sort_key
from spokeline.model import Tables, month_period, month_starts
from spokeline.operators.stored import store
from spokeline.plans.xml_report import (
    customer_xml,
    customer_xml_compat,
    document_tags,
    new_product_xml,
    store_xml,
    store_xml_compat,
)
from spokeline.sinks.xml_file import write_ordered_text_per_file


def orders_of_months(orders: DataFrame, months: list) -> DataFrame:
    """Orders dated in one of ``months``, which are in order but may have gaps; the range reaches the scan."""
    day = F.col("order_date")
    within = (day >= F.lit(months[0])) & (day <= F.lit(month_period(months[-1]).end))
    return orders.where(within).where(F.trunc(day, "month").isin(months))


def monthly_store_activity_report(t: Tables, months: list) -> DataFrame:
    """The corrected store report for every month of ``months`` at once, tagged with ``month``.

    Each store gets one row per customer with an order that month, or one
    idle row; the store-by-month grid is the store table with the month list
    exploded onto it.
    """
    from spokeline.functions.columns import full_name, money_sum, net_value
    from spokeline.operators.lines import lines_of

    orders = orders_of_months(t.store_orders, months).select(
        "order_id", "store_id", "customer_id", F.trunc("order_date", "month").alias("month")
    )
    items = t.order_items.select("order_id", "item_id", "quantity", "list_price", "discount", "loaded_at")
    sales = (
        lines_of(orders, items, how="left")
        .groupBy("store_id", "customer_id", "month")
        .agg(money_sum(net_value(), 4).alias("customer_sales_value"))
    )
    served = orders.groupBy("store_id", "month").agg(F.count_distinct("customer_id").alias("served"))
    heads = t.staffs.where(F.col("store_id").isNotNull()).groupBy("store_id").agg(F.count(F.lit(1)).alias("heads"))
    grid = t.stores.select(
        "store_id", "store_name", F.col("city").alias("store_city"), F.explode(F.array(*[F.lit(m) for m in months])).alias("month")
    )
    names = t.customers.select("customer_id", full_name().alias("customer_name"))
    grid = grid.join(heads, "store_id", "left").join(served, ["store_id", "month"], "left")
    idle = grid.where(F.col("served").isNull())
    rows = sales.join(grid, ["store_id", "month"]).unionByName(idle, allowMissingColumns=True)
    report = rows.join(names, "customer_id", "left")
    return report.select(
        "month",
        "store_id",
        "store_name",
        "store_city",
        F.coalesce(F.col("heads"), F.lit(0)).cast("bigint").alias("employee_count"),
        F.coalesce(F.col("served"), F.lit(0)).cast("bigint").alias("customers_served"),
        "customer_id",
        "customer_name",
        "customer_sales_value",
    )


def monthly_customer_brand_report(t: Tables, months: list, by: tuple[str, ...] = ()) -> DataFrame:
    """The corrected customer report for every month of ``months`` at once, with names and addresses."""
    from spokeline.functions.columns import full_name
    from spokeline.plans.customers import ADDRESS, monthly_customer_brand_totals

    totals = monthly_customer_brand_totals(t.replace(store_orders=orders_of_months(t.store_orders, months)), by)
    people = t.customers.select("customer_id", full_name().alias("full_name"), *ADDRESS)
    return totals.join(people, "customer_id")


def _month_records(df: DataFrame, section: int, key) -> DataFrame:
    return df.select("month", F.lit(section).cast("int").alias("section"), key.alias("sort_key"), "xml")


def new_product_records(t: Tables, first: str, last: str) -> DataFrame:
    """``(month, section, sort_key, xml)`` of the new-product records of every month of a range."""
    products = new_product_xml(monthly_new_products(t, first, last), keep=["month"])
    return _month_records(products, 7, sort_key(F.col("product_id"), text=F.col("store_name")))


def customer_and_store_records(t: Tables, months: list) -> DataFrame:
    """``(month, section, sort_key, xml)`` of the customer and store records of ``months``."""
    customers = customer_xml(monthly_customer_brand_report(t, months), keep=["month"])
    stores = store_xml(monthly_store_activity_report(t, months), keep=["month"])
    return _month_records(customers, 4, sort_key(F.col("customer_id"), text=F.col("brand_name"))).unionByName(
        _month_records(stores, 10, sort_key(F.col("store_id"), F.col("customer_id")))
    )


def compat_records(t: Tables, first: str, last: str, all_items: DataFrame | None = None) -> DataFrame:
    """``(month, section, sort_key, xml)`` of all records of every month of a range, in the original layout and numbers.

    The per-brand totals over all lines, which each month's customers are multiplied with, are computed once.
    ``all_items`` gives these lines if ``t`` has only those of orders up to the range's end; nothing else needs others.
    """
    from spokeline.plans.customers import brand_report_compat, identity_order_counts
    from spokeline.plans.stores import customer_sales, store_report_compat

    by = ("month",)
    orders = orders_of_months(t.store_orders, month_starts(first, last)).withColumn("month", F.trunc("order_date", "month"))
    ever = t if all_items is None else t.replace(order_items=all_items)
    customers = customer_xml_compat(brand_report_compat(identity_order_counts(orders, t, by), ever, by), by)
    stores = store_xml_compat(store_report_compat(customer_sales(orders, t, by), t, by), by)
    # A line with a null product empties the new products of every later month.
    without = t.order_items.where(F.col("product_id").isNull()).select("order_id")
    until = t.store_orders.join(without, "order_id").agg(F.trunc(F.min("order_date"), "month").alias("until"))
    products = monthly_new_products(t, first, last).join(F.broadcast(until), F.expr("until is null or month <= until"))
    products = new_product_xml(products, by)
    return (
        _month_records(customers, 4, sort_key(text=F.col("brand_name")))
        .unionByName(_month_records(stores, 10, sort_key(F.col("store_id"), F.col("customer_id"))))
        .unionByName(_month_records(products, 12, sort_key(F.col("product_id"), text=F.col("store_name"))))
    )


def write_month_files(records: DataFrame, months: list, folder: str, compat: bool = False, prefix: str = "") -> list[str]:
    """Write ``<folder>/<prefix>YYYY-MM.xml`` for each of ``months`` from its records, in one sorted, month-partitioned write."""
    tags = [(m, section, (None, None, None), xml) for m in months for section, xml in document_tags(month_period(m), compat)]
    schema = "month date, section int, sort_key struct<id1:bigint,id2:bigint,text:string>, xml string"
    fragments = records.sparkSession.createDataFrame(tags, schema).unionByName(records)
    fragments = fragments.withColumn("file_name", F.concat(F.lit(prefix), F.date_format("month", "yyyy-MM"), F.lit(".xml")))
    return write_ordered_text_per_file(fragments, folder, "file_name", ["month", "section", "sort_key", "xml"])


def month_file_lines(spark: SparkSession, files: list[str]) -> DataFrame:
    """``(month, line)`` of files named ``YYYY-MM.xml``."""
    lines = spark.read.schema("value string").text(files)
    month = F.to_date(F.concat(F.regexp_extract(F.input_file_name(), r"(\d{4}-\d{2})\.xml$", 1), F.lit("-01")))
    return lines.select(month.alias("month"), F.col("value").alias("line"))


def corrected_records(t: Tables, first: str, last: str) -> DataFrame:
    """``(month, section, sort_key, xml)`` of all records of every month of a range."""
    return new_product_records(t, first, last).unionByName(customer_and_store_records(t, month_starts(first, last)))


def write_both_layouts(t: Tables, first: str, last: str, folder: str) -> list[str]:
    """Write each month's summary as ``corrected_YYYY-MM.xml`` and, in the original layout, ``original_YYYY-MM.xml``.

    The lines of orders up to the range's end are picked from the line table once and stored.
    """
    months = month_starts(first, last)
    orders = t.store_orders.where(F.col("order_date") <= F.lit(month_period(months[-1]).end))
    items = store(t.order_items.join(orders.select("order_id"), "order_id", "left_semi"), "lines-until")
    until = t.replace(store_orders=orders, order_items=items.rows)
    try:
        return [
            *write_month_files(corrected_records(until, first, last), months, folder, prefix="corrected_"),
            *write_month_files(compat_records(until, first, last, t.order_items), months, folder, compat=True, prefix="original_"),
        ]
    finally:
        items.discard()


def monthly_activity_summaries(spark: SparkSession, t: Tables, first: str, last: str, folder: str) -> DataFrame:
    """Write ``<folder>/YYYY-MM.xml`` for each month, each the document the whole job writes
    for that month; return per month the number of customer, new_product and store records.

    The three reports are computed for all months in one pass each and rendered on the executors.
    """
    lines = month_file_lines(spark, write_month_files(corrected_records(t, first, last), month_starts(first, last), folder))
    return lines.groupBy("month").agg(
        F.count_if(F.col("line").startswith("<customer>")).alias("customers"),
        F.count_if(F.col("line").startswith("<new_product>")).alias("new_products"),
        F.count_if(F.col("line").startswith("<store>")).alias("stores"),
    )


def monthly_new_products(t: Tables, first: str, last: str, by: tuple[str, ...] = ()) -> DataFrame:
    """The new-product report for every month of a range, in one pass over the lines.

    With ``by=("store_id",)`` stores that share a name stay apart.

    A product's first sale date over all lines of existing orders (null
    products ignored) fixes the one month in which it is new; that month's lines
    are then summed per product and store name with inner matches.
    """
    from spokeline.functions.columns import int_sum
    from spokeline.operators.lines import ITEM_COLUMNS, lines_of, with_brand, with_category, with_store_name

    months = month_starts(first, last)
    lo, hi = months[0], month_period(months[-1]).end
    orders = t.store_orders.where(F.col("order_date") <= F.lit(hi)).select("order_id", "order_date", "store_id")
    lines = lines_of(orders, t.order_items.select(*ITEM_COLUMNS)).where(F.col("product_id").isNotNull())
    first_sale = lines.groupBy("product_id").agg(F.trunc(F.min("order_date"), "month").alias("month"))
    first_sale = first_sale.where((F.col("month") >= F.lit(lo)) & (F.col("month") <= F.lit(hi)))
    in_month = lines.where((F.col("order_date") >= F.lit(lo)) & (F.col("order_date") <= F.lit(hi))).join(
        first_sale, "product_id"
    )
    in_month = in_month.where(F.trunc("order_date", "month") == F.col("month"))
    rows = with_store_name(with_category(with_brand(in_month, t), t), t)
    return rows.groupBy("month", "product_id", "store_name", "product_name", "brand_name", "category_name", *by).agg(
        int_sum("quantity").alias("units_sold")
    ).select(
        *by,
        "month",
        "product_id",
        "store_name",
        "product_name",
        F.col("brand_name").alias("brand"),
        F.col("category_name").alias("category"),
        "units_sold",
    )
