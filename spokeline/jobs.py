"""Runnable jobs: each reads the eight tables under a folder and returns one report.

Every job takes ``(spark, root)`` first, where ``root`` holds
``<table>.parquet`` for the eight tables, followed by its own parameters with
the defaults of the standard reporting quarter (2021-03-01 to 2021-05-31).
All but the streams also take :class:`~spokeline.model.Tables` as ``root``: read
from a database, or without the rows that :func:`load_tables` counts as rejected.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from spokeline.model import Tables, as_period, month_starts, parse_day
from spokeline.plans import customers as C
from spokeline.plans import products as P
from spokeline.plans import sales as S
from spokeline.plans import stores as ST
from spokeline.sources.files import read_tables

DEFAULT_START = "2021-03-01"
DEFAULT_END = "2021-05-31"


def _period(start, end):
    return as_period(DEFAULT_START if start is None else start, DEFAULT_END if end is None else end)


# Sources -------------------------------------------------------------------

def load_tables(spark: SparkSession, root: str | Tables) -> DataFrame:
    from spokeline.sources.files import load_tables as _load

    return _load(spark, root)


# Orders and lines ------------------------------------------------------------

def orders_in_period(spark: SparkSession, root: str | Tables, start: str | None = None, end: str | None = None) -> DataFrame:
    from spokeline.operators.lines import orders_in_period as _f

    return _f(read_tables(spark, root).store_orders, _period(start, end))


def products_sold_before(spark: SparkSession, root: str | Tables, day: str = DEFAULT_START) -> DataFrame:
    return P.products_sold_before(read_tables(spark, root), parse_day(day))


def product_store_sales(spark: SparkSession, root: str | Tables, start: str | None = None, end: str | None = None) -> DataFrame:
    return P.product_store_sales(read_tables(spark, root), _period(start, end))


def line_values(spark: SparkSession, root: str | Tables) -> DataFrame:
    return S.line_values(read_tables(spark, root))


def period_order_lines(spark: SparkSession, root: str | Tables, start: str | None = None, end: str | None = None) -> DataFrame:
    return S.period_order_lines(read_tables(spark, root), _period(start, end))


def order_totals(spark: SparkSession, root: str | Tables) -> DataFrame:
    return S.order_totals(read_tables(spark, root))


def orders_without_lines(spark: SparkSession, root: str | Tables, start: str | None = None, end: str | None = None) -> DataFrame:
    return S.orders_without_lines(read_tables(spark, root), _period(start, end))


def brand_store_sales(spark: SparkSession, root: str | Tables, start: str | None = None, end: str | None = None) -> DataFrame:
    return S.brand_store_sales(read_tables(spark, root), _period(start, end))


def category_brand_rollup(spark: SparkSession, root: str | Tables, start: str | None = None, end: str | None = None) -> DataFrame:
    return S.category_brand_rollup(read_tables(spark, root), _period(start, end))


def monthly_store_activity(spark: SparkSession, root: str | Tables) -> DataFrame:
    return S.monthly_store_activity(read_tables(spark, root))


def store_sales_period_over_period(spark: SparkSession, root: str | Tables, start: str | None = None, end: str | None = None) -> DataFrame:
    return S.store_sales_period_over_period(read_tables(spark, root), _period(start, end))


def top_customers_per_store(spark: SparkSession, root: str | Tables, start: str | None = None, end: str | None = None, k: int = 10) -> DataFrame:
    return S.top_customers_per_store(read_tables(spark, root), _period(start, end), k)


def new_customers_by_store(spark: SparkSession, root: str | Tables, start: str | None = None, end: str | None = None) -> DataFrame:
    return S.new_customers_by_store(read_tables(spark, root), _period(start, end))


# Customers -------------------------------------------------------------------

def customer_profiles(spark: SparkSession, root: str | Tables) -> DataFrame:
    return C.customer_profiles(read_tables(spark, root))


def customer_order_counts(spark: SparkSession, root: str | Tables, start: str | None = None, end: str | None = None) -> DataFrame:
    return C.customer_order_counts(read_tables(spark, root), _period(start, end))


def brand_totals(spark: SparkSession, root: str | Tables) -> DataFrame:
    return C.brand_line_totals(read_tables(spark, root))


def customer_brand_report(spark: SparkSession, root: str | Tables, start: str | None = None, end: str | None = None) -> DataFrame:
    return C.customer_brand_report(read_tables(spark, root), _period(start, end))


def customer_brand_report_compat(spark: SparkSession, root: str | Tables, start: str | None = None, end: str | None = None) -> DataFrame:
    return C.customer_brand_report_compat(read_tables(spark, root), _period(start, end))


def customer_name_address_groups(spark: SparkSession, root: str | Tables) -> DataFrame:
    return C.customer_name_address_groups(read_tables(spark, root))


def monthly_customer_brand_totals(spark: SparkSession, root: str | Tables) -> DataFrame:
    return C.monthly_customer_brand_totals(read_tables(spark, root))


def customer_retention_cohorts(spark: SparkSession, root: str | Tables) -> DataFrame:
    from spokeline.plans.cohorts import customer_retention_cohorts as _f

    return _f(read_tables(spark, root))


def brand_switching(spark: SparkSession, root: str | Tables) -> DataFrame:
    from spokeline.plans.switching import brand_switching as _f

    return _f(read_tables(spark, root))


def customer_value_scores(spark: SparkSession, root: str | Tables) -> DataFrame:
    from spokeline.plans.scores import customer_value_scores as _f

    return _f(read_tables(spark, root))


# Products --------------------------------------------------------------------

def new_product_report(spark: SparkSession, root: str | Tables, start: str | None = None, end: str | None = None) -> DataFrame:
    return P.new_product_report(read_tables(spark, root), _period(start, end))


def new_product_report_compat(spark: SparkSession, root: str | Tables, start: str | None = None, end: str | None = None) -> DataFrame:
    return P.new_product_report(read_tables(spark, root), _period(start, end), null_aware=True)


def product_first_sales(spark: SparkSession, root: str | Tables) -> DataFrame:
    return P.product_first_sales(read_tables(spark, root))


def top_new_products(spark: SparkSession, root: str | Tables, start: str | None = None, end: str | None = None, k: int = 20) -> DataFrame:
    return P.top_new_products(read_tables(spark, root), _period(start, end), k)


def unsold_products(spark: SparkSession, root: str | Tables, start: str | None = None, end: str | None = None) -> DataFrame:
    return P.unsold_products(read_tables(spark, root), _period(start, end))


def products_bought_together(spark: SparkSession, root: str | Tables) -> DataFrame:
    from spokeline.plans.baskets import products_bought_together as _f

    return _f(read_tables(spark, root))


# Stores ----------------------------------------------------------------------

def store_headcount(spark: SparkSession, root: str | Tables) -> DataFrame:
    return ST.store_headcount(read_tables(spark, root))


def store_customers_served(spark: SparkSession, root: str | Tables, start: str | None = None, end: str | None = None) -> DataFrame:
    return ST.store_customers_served(read_tables(spark, root), _period(start, end))


def store_customer_sales(spark: SparkSession, root: str | Tables, start: str | None = None, end: str | None = None) -> DataFrame:
    return ST.store_customer_sales(read_tables(spark, root), _period(start, end))


def store_activity_report(spark: SparkSession, root: str | Tables, start: str | None = None, end: str | None = None) -> DataFrame:
    return ST.store_activity_report(read_tables(spark, root), _period(start, end))


def store_activity_report_compat(spark: SparkSession, root: str | Tables, start: str | None = None, end: str | None = None) -> DataFrame:
    return ST.store_activity_report_compat(read_tables(spark, root), _period(start, end))


def store_staff_coverage(spark: SparkSession, root: str | Tables, start: str | None = None, end: str | None = None) -> DataFrame:
    return ST.store_staff_coverage(read_tables(spark, root), _period(start, end))


def sales_per_staff(spark: SparkSession, root: str | Tables, start: str | None = None, end: str | None = None) -> DataFrame:
    return ST.sales_per_staff(read_tables(spark, root), _period(start, end))


def open_order_backlog(spark: SparkSession, root: str | Tables, start: str = "2025-01-01", end: str = "2025-12-31") -> DataFrame:
    from spokeline.plans.backlog import open_order_backlog as _f

    return _f(read_tables(spark, root), _period(start, end))


def store_demand_forecast(spark: SparkSession, root: str | Tables, first: str = "2025-07") -> DataFrame:
    from spokeline.plans.forecast import store_demand_forecast as _f

    return _f(read_tables(spark, root), month_starts(first, first)[0])


# XML -------------------------------------------------------------------------

def customer_xml(spark: SparkSession, root: str | Tables, start: str | None = None, end: str | None = None) -> DataFrame:
    from spokeline.plans import xml_report as X

    return X.customer_xml(C.customer_brand_report(read_tables(spark, root), _period(start, end)))


def customer_xml_compat(spark: SparkSession, root: str | Tables, start: str | None = None, end: str | None = None) -> DataFrame:
    from spokeline.plans import xml_report as X

    return X.customer_xml_compat(C.customer_brand_report_compat(read_tables(spark, root), _period(start, end)))


def new_product_xml(spark: SparkSession, root: str | Tables, start: str | None = None, end: str | None = None) -> DataFrame:
    from spokeline.plans import xml_report as X

    return X.new_product_xml(P.new_product_report(read_tables(spark, root), _period(start, end)))


def store_xml(spark: SparkSession, root: str | Tables, start: str | None = None, end: str | None = None) -> DataFrame:
    from spokeline.plans import xml_report as X

    return X.store_xml(ST.store_activity_report(read_tables(spark, root), _period(start, end)))


def store_xml_compat(spark: SparkSession, root: str | Tables, start: str | None = None, end: str | None = None) -> DataFrame:
    from spokeline.plans import xml_report as X

    return X.store_xml_compat(ST.store_activity_report_compat(read_tables(spark, root), _period(start, end)))


def activity_summary_xml(
    spark: SparkSession,
    root: str | Tables,
    start: str | None = None,
    end: str | None = None,
    path: str | None = None,
    compat: bool = False,
) -> DataFrame:
    """Whole job: build the three reports, write them as one XML file, return its records read back."""
    from spokeline.outputs import output_path
    from spokeline.plans.xml_report import write_summary
    from spokeline.sinks.xml_file import read_summary_records

    period = _period(start, end)
    target = path or output_path(spark, "activity_summary_compat.xml" if compat else "activity_summary.xml")
    write_summary(spark, read_tables(spark, root), period, target, compat)
    return read_summary_records(spark, target)


def activity_summary_xml_compat(
    spark: SparkSession, root: str | Tables, start: str | None = None, end: str | None = None, path: str | None = None
) -> DataFrame:
    return activity_summary_xml(spark, root, start, end, path, compat=True)


def write_summary_file(spark: SparkSession, root: str | Tables, path: str | None = None) -> DataFrame:
    """Write the default quarter's summary fragments as one file; return its lines with positions."""
    from spokeline.outputs import output_path
    from spokeline.plans.xml_report import write_summary
    from spokeline.sinks.xml_file import read_lines_with_position

    target = path or output_path(spark, "summary_fragments.xml")
    write_summary(spark, read_tables(spark, root), _period(None, None), target)
    return read_lines_with_position(spark, target)


def monthly_activity_summaries(
    spark: SparkSession, root: str | Tables, first: str = "2025-01", last: str = "2025-12", folder: str | None = None
) -> DataFrame:
    """One activity summary file per calendar month (``YYYY-MM.xml``); returns record counts per month."""
    from spokeline.plans.monthly import monthly_activity_summaries as _run
    from spokeline.outputs import output_path

    return _run(spark, read_tables(spark, root), first, last, folder or output_path(spark, "monthly_summaries"))


def store_month_summary_xml(
    spark: SparkSession, root: str | Tables, first: str = "2025-01", last: str = "2025-12", folder: str | None = None
) -> DataFrame:
    """One file per store with its own activity summary of every month; returns their records read back."""
    from spokeline.outputs import output_path
    from spokeline.plans.store_files import store_month_summary_xml as _run

    return _run(spark, read_tables(spark, root), first, last, folder or output_path(spark, "store_summaries"))


def refresh_changed_summaries(
    spark: SparkSession,
    root: str | Tables,
    folder: str,
    since: _dt.datetime,
    until: _dt.datetime,
    first: str = "2025-01",
    last: str = "2025-12",
) -> DataFrame:
    """Rewrite the monthly summary files in ``folder`` that rows loaded from ``since`` to before ``until`` change."""
    from spokeline.plans.refresh import refresh_changed_summaries as _run

    return _run(spark, read_tables(spark, root), since, until, first, last, folder)


def summary_archive_tables(spark: SparkSession, archive: str, folder: str | None = None) -> DataFrame:
    """Read the XML summaries in the folder ``archive`` into tables in ``folder``; return all their records."""
    from spokeline.outputs import output_path
    from spokeline.sources.archive import summary_archive_tables as _run

    return _run(spark, archive, folder or output_path(spark, "summary_archive"))


# Data quality ------------------------------------------------------------------

def clean_order_lines(spark: SparkSession, root: str | Tables, folder: str | None = None) -> DataFrame:
    from spokeline.outputs import output_path
    from spokeline.plans import quality as Qa

    return Qa.clean_order_lines(read_tables(spark, root), folder or output_path(spark, "order_lines"))


def invalid_orders(spark: SparkSession, root: str | Tables, path: str | None = None) -> DataFrame:
    from spokeline.outputs import output_path
    from spokeline.plans import quality as Qa

    return Qa.write_invalid_orders(read_tables(spark, root), path or output_path(spark, "invalid_orders"))


def referential_integrity_report(spark: SparkSession, root: str | Tables) -> DataFrame:
    from spokeline.plans import quality as Qa

    return Qa.referential_integrity_report(read_tables(spark, root))


def orphan_order_lines(spark: SparkSession, root: str | Tables) -> DataFrame:
    from spokeline.plans import quality as Qa

    return Qa.orphan_order_lines(read_tables(spark, root))


def late_line_restatement(
    spark: SparkSession, root: str | Tables, start: str | None = None, end: str | None = None, cutoff: _dt.datetime | None = None
) -> DataFrame:
    from spokeline.plans import quality as Qa

    return Qa.late_line_restatement(read_tables(spark, root), _period(start, end), cutoff)


# People ----------------------------------------------------------------------

def customer_duplicate_clusters(spark: SparkSession, root: str | Tables) -> DataFrame:
    from spokeline.plans import people

    return people.customer_duplicate_clusters(read_tables(spark, root))


def person_brand_report(spark: SparkSession, root: str | Tables, start: str | None = None, end: str | None = None) -> DataFrame:
    from spokeline.plans import people

    return people.person_brand_report(read_tables(spark, root), _period(start, end))


def merge_duplicate_customers(spark: SparkSession, root: str | Tables, folder: str | None = None) -> DataFrame:
    from spokeline.outputs import output_path
    from spokeline.plans import people

    return people.merge_duplicate_customers(read_tables(spark, root), folder or output_path(spark, "merged_customers"))


def retire_inactive_customers(
    spark: SparkSession,
    root: str | Tables,
    cutoff: str = "2023-01-01",
    first: str = "2022-01",
    last: str = "2022-12",
    table: str | None = None,
    summaries: str | None = None,
) -> DataFrame:
    """Remove the personal data of people inactive since ``cutoff`` from the customers and the monthly summaries."""
    import uuid

    from spokeline.outputs import output_path
    from spokeline.plans.retention import retire_inactive_customers as _run

    table = table or output_path(spark, f"retired_customers/{uuid.uuid4().hex}/customers.parquet")
    summaries = summaries or output_path(spark, "monthly_summaries")
    return _run(spark, read_tables(spark, root), parse_day(cutoff), first, last, table, summaries)


# Estimates -------------------------------------------------------------------

def approx_customers_served(spark: SparkSession, root: str | Tables, start: str | None = None, end: str | None = None) -> DataFrame:
    from spokeline.plans import approx

    return approx.approx_customers_served(read_tables(spark, root), _period(start, end))


def approx_order_value_quantiles(spark: SparkSession, root: str | Tables, start: str | None = None, end: str | None = None) -> DataFrame:
    from spokeline.plans import approx

    return approx.approx_order_value_quantiles(read_tables(spark, root), _period(start, end))


def approx_heavy_products(
    spark: SparkSession, root: str | Tables, start: str | None = None, end: str | None = None, threshold: float = 0.01
) -> DataFrame:
    from spokeline.plans import approx

    return approx.approx_heavy_products(read_tables(spark, root), _period(start, end), threshold)


def approx_brand_customer_reach(spark: SparkSession, root: str | Tables) -> DataFrame:
    from spokeline.plans import approx

    return approx.approx_brand_customer_reach(read_tables(spark, root))


# Monthly ---------------------------------------------------------------------

def monthly_new_products(spark: SparkSession, root: str | Tables, first: str = "2017-01", last: str = "2025-12") -> DataFrame:
    from spokeline.plans.monthly import monthly_new_products as _f

    return _f(read_tables(spark, root), first, last)


# Streams ---------------------------------------------------------------------

def _stream_work(spark: SparkSession, name: str, work: str | None) -> str:
    """A fresh work folder per run unless the caller names one to resume from."""
    import uuid

    from spokeline.outputs import output_path

    return work or output_path(spark, f"streams/{name}-{uuid.uuid4().hex[:8]}")


def streaming_line_dedup(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    from spokeline.streaming import jobs as SJ

    w = _stream_work(spark, "line_dedup", work)
    return SJ.streaming_line_dedup(spark, root, f"{w}/lines", f"{w}/_checkpoints/line_dedup")


def streaming_store_daily_sales(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    from spokeline.streaming import jobs as SJ

    return SJ.streaming_store_daily_sales(spark, root, _stream_work(spark, "store_daily_sales", work))


def streaming_new_product_alerts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    from spokeline.streaming import jobs as SJ

    return SJ.streaming_new_product_alerts(spark, root, _stream_work(spark, "new_product_alerts", work))


def streaming_customer_brand_totals(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    from spokeline.streaming import jobs as SJ

    t = read_tables(spark, root)
    return SJ.streaming_customer_brand_totals(spark, root, _stream_work(spark, "customer_brand_totals", work), t.products, t.brands)


def late_order_headers(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    from spokeline.streaming import jobs as SJ

    return SJ.late_order_headers(spark, root, _stream_work(spark, "late_order_headers", work))


# Daily loads -----------------------------------------------------------------

def _merge_loads(spark: SparkSession, root: str | Tables, state: str, merge, first: str | None, last: str | None) -> None:
    """Merge the loads of the days ``first`` .. ``last``, by default all that the tables hold."""
    from spokeline.plans.incremental import load_days

    t = read_tables(spark, root)
    days = load_days(t) if first is None or last is None else (first, last)
    if days:
        merge(t, state, days[0] if first is None else first, days[1] if last is None else last)


def first_sale_dates_upsert(
    spark: SparkSession, root: str | Tables, state: str | None = None, first: str | None = None, last: str | None = None
) -> DataFrame:
    """Merge daily loads into the first and last sale date of each product; return the table."""
    from spokeline.plans import incremental as I

    s = state or _stream_work(spark, "first_sale_dates", None)
    _merge_loads(spark, root, s, I.first_sale_dates_merge, first, last)
    return I.first_sale_dates(spark, s)


def incremental_store_customer_sales(
    spark: SparkSession, root: str | Tables, state: str | None = None, first: str | None = None, last: str | None = None
) -> DataFrame:
    """Merge daily loads into net sales per store, customer and order day; return the table."""
    from spokeline.plans import incremental as I

    s = state or _stream_work(spark, "store_customer_day_sales", None)
    _merge_loads(spark, root, s, I.store_customer_sales_merge, first, last)
    return I.store_customer_day_sales(spark, s)
