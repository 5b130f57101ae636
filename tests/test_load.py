"""Key checks of the tables, and reports without the rejected rows."""

import pytest

from fixture import CUSTOMERS, PERIOD, fixture_tables
from helpers import assert_same_rows
from spokeline import jobs
from spokeline.sources.files import conform, kept_tables


def test_load_report_by_hand(spark):
    t = fixture_tables(spark)
    no_key = t.customers.limit(1).withColumn("customer_id", t.customers.customer_id - t.customers.customer_id.cast("string").cast("bigint"))
    no_key = no_key.selectExpr("nullif(customer_id, 0) AS customer_id", *t.customers.columns[1:])
    bad = t.replace(
        customers=t.customers.union(t.customers.where("customer_id < 3")).union(no_key),
        order_items=t.order_items.union(t.order_items.where("item_id = 1")),
    )
    rows = {r.table_name: tuple(r)[1:] for r in jobs.load_tables(spark, bad).collect()}
    n = len(CUSTOMERS)
    assert rows["customers"] == (n + 3, 1, 2, n)
    assert rows["order_items"] == (8, 0, 1, 7)
    assert rows["stores"] == (4, 0, 0, 4)
    # Without the rejected rows the report is that of the sound tables.
    expected = jobs.customer_brand_report(spark, t, *PERIOD).collect()
    assert_same_rows(jobs.customer_brand_report(spark, kept_tables(bad), *PERIOD).collect(), expected)


def test_missing_or_wrong_column(spark):
    brands = fixture_tables(spark).brands
    with pytest.raises(ValueError, match="no column 'brand_name'"):
        conform(brands.drop("brand_name"), "brands")
    with pytest.raises(ValueError, match="cannot be read"):
        conform(brands.selectExpr("brand_id", "array(brand_name) AS brand_name"), "brands")
