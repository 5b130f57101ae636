"""Each batch report equals its plain SQL statement, run by DuckDB over the same files."""

import pytest

from conftest import data_root
from helpers import assert_same_rows, duckdb_rows
from spokeline import jobs
from spokeline.plans import sql_equivalents as Q

CASES = {
    "orders_in_period": Q.ORDERS_IN_PERIOD_SQL,
    "products_sold_before": Q.PRODUCTS_SOLD_BEFORE_SQL,
    "product_store_sales": Q.PRODUCT_STORE_SALES_SQL,
    "new_product_report": Q.NEW_PRODUCT_REPORT_SQL,
    "new_product_report_compat": Q.NEW_PRODUCT_REPORT_COMPAT_SQL,
    "customer_order_counts": Q.CUSTOMER_ORDER_COUNTS_SQL,
    "brand_totals": Q.BRAND_TOTALS_SQL,
    "store_headcount": Q.STORE_HEADCOUNT_SQL,
    "store_customers_served": Q.STORE_CUSTOMERS_SERVED_SQL,
    "store_customer_sales": Q.STORE_CUSTOMER_SALES_SQL,
    "line_values": Q.LINE_VALUES_SQL,
    "customer_profiles": Q.CUSTOMER_PROFILES_SQL,
    "period_order_lines": Q.PERIOD_ORDER_LINES_SQL,
    "customer_brand_report": Q.CUSTOMER_BRAND_REPORT_SQL,
    "customer_brand_report_compat": Q.CUSTOMER_BRAND_REPORT_COMPAT_SQL,
    "store_activity_report": Q.STORE_ACTIVITY_REPORT_SQL,
    "store_activity_report_compat": Q.STORE_ACTIVITY_REPORT_COMPAT_SQL,
    "order_totals": Q.ORDER_TOTALS_SQL,
    "orders_without_lines": Q.ORDERS_WITHOUT_LINES_SQL,
    "brand_store_sales": Q.BRAND_STORE_SALES_SQL,
    "category_brand_rollup": Q.CATEGORY_BRAND_ROLLUP_SQL,
    "monthly_store_activity": Q.MONTHLY_STORE_ACTIVITY_SQL,
    "monthly_customer_brand_totals": Q.MONTHLY_CUSTOMER_BRAND_TOTALS_SQL,
    "store_sales_period_over_period": Q.STORE_SALES_PERIOD_OVER_PERIOD_SQL,
    "top_customers_per_store": Q.TOP_CUSTOMERS_PER_STORE_SQL,
    "top_new_products": Q.TOP_NEW_PRODUCTS_SQL,
    "new_customers_by_store": Q.NEW_CUSTOMERS_BY_STORE_SQL,
    "unsold_products": Q.UNSOLD_PRODUCTS_SQL,
    "product_first_sales": Q.PRODUCT_FIRST_SALES_SQL,
    "sales_per_staff": Q.SALES_PER_STAFF_SQL,
    "store_staff_coverage": Q.STORE_STAFF_COVERAGE_SQL,
    "customer_name_address_groups": Q.CUSTOMER_NAME_ADDRESS_GROUPS_SQL,
    "referential_integrity_report": Q.REFERENTIAL_INTEGRITY_REPORT_SQL,
    "orphan_order_lines": Q.ORPHAN_ORDER_LINES_SQL,
    "late_line_restatement": Q.LATE_LINE_RESTATEMENT_SQL,
    "monthly_new_products": Q.MONTHLY_NEW_PRODUCTS_SQL,
    "products_bought_together": Q.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "customer_retention_cohorts": Q.CUSTOMER_RETENTION_COHORTS_SQL,
    "brand_switching": Q.BRAND_SWITCHING_SQL,
    "open_order_backlog": Q.OPEN_ORDER_BACKLOG_SQL,
    "customer_value_scores": Q.CUSTOMER_VALUE_SCORES_SQL,
}

# Jobs that write tables before returning them, run with an output folder of the test's own.
WRITING_CASES = {
    "clean_order_lines": (Q.CLEAN_ORDER_LINES_SQL, "folder"),
    "invalid_orders": (Q.INVALID_ORDERS_SQL, "path"),
}


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(WRITING_CASES))
def test_written_report_matches_sql(spark, scratch, name, data_set):
    root = f"{data_root()}/{data_set}"
    sql, arg = WRITING_CASES[name]
    df = getattr(jobs, name)(spark, root, **{arg: f"{scratch}/{name}"})
    assert_same_rows(df.collect(), duckdb_rows(root, sql), f"{name} on {data_set}")


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, data_set):
    root = f"{data_root()}/{data_set}"
    df = getattr(jobs, name)(spark, root)
    expected = duckdb_rows(root, CASES[name])
    assert_same_rows(df.collect(), expected, f"{name} on {data_set}")
