"""The XML activity summary: record elements rendered on executors, and the
document assembled as ordered fragments.

A fragment is one row ``(section int, sort_key struct, xml string)``. Sections
number the parts of the document in order (declaration, root tag, time span,
list tags, records); within a section, records are ordered by ``sort_key`` and
then by their text, so the document is the same however the rows are
partitioned. Nothing is collected: the sorted fragments are written as text by
the executors and joined into one file (see :mod:`spokeline.sinks.xml_file`).

Corrected layout::

    activity_summary
      time_span { start_date, end_date }
      customer_list  customer* { customer_name, address{...}, brand, order_value, bicycles_purchased }
      product_list   new_product* { product_name, brand, category, store_sales{ store_name, units_sold } }
      store_list     store* { store_name, store_city, employee_count, customers_served,
                              customer_sales{ customer_name, customer_sales_value } }

Compatible layout: customers without ``brand`` and with measures printed as
Java doubles, an empty ``product_list``, store rows as five unwrapped
siblings, and the ``new_product`` elements directly under the root after
``store_list``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.functions.columns import as_java_double_text, exact_text
from spokeline.functions.xml import element, leaf, siblings, sort_key
from spokeline.model import Period, Tables
from spokeline.operators.lines import ITEM_COLUMNS, orders_in_period
from spokeline.operators.stored import store
from spokeline.plans.customers import customer_brand_report, customer_brand_report_compat
from spokeline.plans.products import new_product_report
from spokeline.plans.stores import store_activity_report, store_activity_report_compat
from spokeline.sinks.xml_file import write_fragments

FRAGMENT_SCHEMA = "section int, sort_key struct<id1:bigint,id2:bigint,text:string>, xml string"
DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>'


def _address():
    return element(
        "address",
        leaf("street_address", F.col("street")),
        leaf("city", F.col("city")),
        leaf("state", F.col("state")),
        leaf("zip_code", F.col("zip_code")),
    )


def customer_xml(report: DataFrame, keep: list[str] = ()) -> DataFrame:
    """One ``customer`` element per corrected customer report row, brand written out."""
    xml = element(
        "customer",
        leaf("customer_name", F.col("full_name")),
        _address(),
        leaf("brand", F.col("brand_name")),
        leaf("order_value", exact_text(F.col("order_value"))),
        leaf("bicycles_purchased", exact_text(F.col("bicycles_purchased"))),
    )
    return report.select(*keep, "customer_id", "brand_name", xml.alias("xml"))


def customer_xml_compat(report: DataFrame, keep: list[str] = ()) -> DataFrame:
    """``customer`` elements in the original layout: no brand, measures as Java doubles."""
    xml = element(
        "customer",
        leaf("customer_name", F.col("full_name")),
        _address(),
        leaf("order_value", as_java_double_text(F.col("order_value"))),
        leaf("bicycles_purchased", as_java_double_text(F.col("bicycles_purchased"))),
    )
    return report.select(*keep, "brand_name", xml.alias("xml"))


def new_product_xml(report: DataFrame, keep: list[str] = ()) -> DataFrame:
    """One ``new_product`` element per new-product report row, with one ``store_sales`` child."""
    xml = element(
        "new_product",
        leaf("product_name", F.col("product_name")),
        leaf("brand", F.col("brand")),
        leaf("category", F.col("category")),
        element("store_sales", leaf("store_name", F.col("store_name")), leaf("units_sold", exact_text(F.col("units_sold")))),
    )
    return report.select(*keep, "product_id", "store_name", xml.alias("xml"))


def _store_children():
    return [
        leaf("store_name", F.col("store_name")),
        leaf("store_city", F.col("store_city")),
        leaf("employee_count", exact_text(F.col("employee_count"))),
        leaf("customers_served", exact_text(F.col("customers_served"))),
        element(
            "customer_sales",
            leaf("customer_name", F.col("customer_name")),
            leaf("customer_sales_value", exact_text(F.col("customer_sales_value"))),
        ),
    ]


def store_xml(report: DataFrame, keep: list[str] = ()) -> DataFrame:
    """One wrapped ``store`` element per corrected store report row."""
    return report.select(*keep, "store_id", "customer_id", element("store", *_store_children()).alias("xml"))


def store_xml_compat(report: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Store report rows as five sibling elements with no wrapping element."""
    return report.select(*keep, "store_id", "customer_id", siblings(*_store_children()).alias("xml"))


def time_span_xml(period: Period) -> str:
    start, end = period.iso()
    return f"<time_span><start_date>{start}</start_date><end_date>{end}</end_date></time_span>"


def _tags(spark: SparkSession, rows: list[tuple[int, str]]) -> DataFrame:
    return spark.createDataFrame(
        [(section, (None, None, None), xml) for section, xml in rows], FRAGMENT_SCHEMA
    )


def _records(df: DataFrame, section: int, key) -> DataFrame:
    return df.select(F.lit(section).cast("int").alias("section"), key.alias("sort_key"), "xml")


def document_tags(period: Period, compat: bool = False) -> list[tuple[int, str]]:
    """The fixed fragments of a document (declaration, root, time span, list tags) with their sections."""
    if compat:
        return [
            (0, DECLARATION),
            (1, "<activity_summary>"),
            (2, time_span_xml(period)),
            (3, "<customer_list>"),
            (5, "</customer_list>"),
            (6, "<product_list></product_list>"),
            (9, "<store_list>"),
            (11, "</store_list>"),
            (13, "</activity_summary>"),
        ]
    return [
        (0, DECLARATION),
        (1, "<activity_summary>"),
        (2, time_span_xml(period)),
        (3, "<customer_list>"),
        (5, "</customer_list>"),
        (6, "<product_list>"),
        (8, "</product_list>"),
        (9, "<store_list>"),
        (11, "</store_list>"),
        (12, "</activity_summary>"),
    ]


def summary_fragments(
    spark: SparkSession, t: Tables, period: Period, compat: bool = False, period_items: DataFrame | None = None
) -> DataFrame:
    """All fragments of the activity summary for ``period``, in either layout.

    ``period_items`` may give the rows of ``order_items`` that belong to the period's orders, for
    the reports that need no others.
    """
    if compat:
        customers = customer_xml_compat(customer_brand_report_compat(t, period))
        products = new_product_xml(new_product_report(t, period, null_aware=True))
        stores = store_xml_compat(store_activity_report_compat(t, period))
        customer_key = sort_key(text=F.col("brand_name"))
        product_section = 12
    else:
        within = t if period_items is None else t.replace(order_items=period_items)
        customers = customer_xml(customer_brand_report(within, period))
        products = new_product_xml(new_product_report(t, period))
        stores = store_xml(store_activity_report(within, period))
        customer_key = sort_key(F.col("customer_id"), text=F.col("brand_name"))
        product_section = 7
    parts = [
        _tags(spark, document_tags(period, compat)),
        _records(customers, 4, customer_key),
        _records(products, product_section, sort_key(F.col("product_id"), text=F.col("store_name"))),
        _records(stores, 10, sort_key(F.col("store_id"), F.col("customer_id"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_summary(spark: SparkSession, t: Tables, period: Period, path: str, compat: bool = False) -> None:
    """Write the activity summary for ``period`` as one file at ``path``.

    The period's lines are picked from the whole line table once and stored, as both
    the customer and the store report read them. The compatible customer report counts
    lines of all time, so that layout has nothing to share.
    """
    if compat:
        write_fragments(summary_fragments(spark, t, period, compat), path)
        return
    orders = orders_in_period(t.store_orders, period).select("order_id")
    items = store(t.order_items.select(*ITEM_COLUMNS).join(orders, "order_id", "left_semi"), "period-lines")
    try:
        write_fragments(summary_fragments(spark, t, period, period_items=items.rows), path)
    finally:
        items.discard()
