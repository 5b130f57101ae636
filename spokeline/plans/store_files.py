"""One XML file per store for its manager: the store's own activity summary for every month of a range."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.functions.xml import sort_key
from spokeline.model import Tables, month_period, month_starts
from spokeline.operators.stored import store
from spokeline.plans.monthly import monthly_customer_brand_report, monthly_new_products, monthly_store_activity_report
from spokeline.plans.xml_report import DECLARATION, customer_xml, document_tags, new_product_xml, store_xml
from spokeline.sinks.xml_file import summary_records, write_ordered_text_per_file

ROOT = "store_summaries"
STORE = ("store_id",)


def _tags(stores: DataFrame, months: list[_dt.date]) -> DataFrame:
    """The fixed lines of every store's file: those of each month's summary inside one root element."""
    tags = [(months[0], -2, DECLARATION), (months[0], -1, f"<{ROOT}>"), (months[-1], 99, f"</{ROOT}>")]
    tags += [(m, section, xml) for m in months for section, xml in document_tags(month_period(m)) if xml != DECLARATION]
    lines = [F.struct(F.lit(m).alias("month"), F.lit(s).alias("section"), F.lit(xml).alias("xml")) for m, s, xml in tags]
    return stores.select("store_id", F.explode(F.array(*lines)).alias("tag")).select(
        "store_id", "tag.month", "tag.section", sort_key().alias("sort_key"), "tag.xml"
    )


def _records(t: Tables, first: str, last: str) -> DataFrame:
    months = month_starts(first, last)
    keep = ["month", *STORE]
    customers = customer_xml(monthly_customer_brand_report(t, months, STORE), keep)
    products = new_product_xml(monthly_new_products(t, first, last, STORE), keep)
    activity = store_xml(monthly_store_activity_report(t, months), ["month"])
    parts = [
        (customers, 4, sort_key(F.col("customer_id"), text=F.col("brand_name"))),
        (products, 7, sort_key(F.col("product_id"), text=F.col("store_name"))),
        (activity, 10, sort_key(F.col("store_id"), F.col("customer_id"))),
    ]
    rows = _tags(t.stores, months)
    for records, section, key in parts:
        rows = rows.unionByName(
            records.select("store_id", "month", F.lit(section).alias("section"), key.alias("sort_key"), "xml")
        )
    # Orders may name a store that is not in the table; it gets no file.
    return rows.join(t.stores.select("store_id"), "store_id", "left_semi")


def read_store_files(spark: SparkSession, files: list[str]) -> DataFrame:
    """``(store_id, month, section, fields)`` for every record of files named ``STORE_ID.xml``.

    A record belongs to the month of the last time span before it in its file.
    """
    lines = spark.read.schema("value string").text(files).select(
        F.regexp_extract("_metadata.file_name", r"^(-?\d+)\.xml$", 1).cast("bigint").alias("store_id"),
        F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row")).alias("at"),
        F.col("value").alias("line"),
    )
    records = store(summary_records(lines), "store-file-records").rows
    month = F.col("fields")["start_date"].cast("date").alias("month")
    spans = records.where("section = 'time_span'").groupBy("store_id").agg(F.collect_list(F.struct("at", month)).alias("spans"))
    before = F.filter("spans", lambda span: span["at"] <= F.col("at"))
    return records.join(spans, "store_id").select("store_id", F.array_max(before)["month"].alias("month"), "section", "fields")


def store_month_summary_xml(spark: SparkSession, t: Tables, first: str, last: str, folder: str) -> DataFrame:
    """Write ``<folder>/STORE_ID.xml`` for each store; return the records of all files read back.

    Customers are totalled over their orders at the store. A product is new where no store sold it before
    the month. A rerun replaces each file once the new one is complete.
    """
    rows = _records(t, first, last).withColumn("file_name", F.concat(F.col("store_id").cast("string"), F.lit(".xml")))
    files = write_ordered_text_per_file(rows, folder, "file_name", ["month", "section", "sort_key", "xml"])
    if not files:
        return spark.createDataFrame([], "store_id bigint, month date, section string, fields map<string,string>")
    return read_store_files(spark, files)
