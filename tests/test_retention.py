"""Inactive people lose their personal data, in the table and in the published summaries, and no figure changes."""

import datetime as dt
import os

import pytest
from conftest import data_root
from fixture import fixture_tables
from helpers import assert_same_rows
from spokeline.model import Period
from spokeline.plans.customers import customer_brand_report
from spokeline.plans.retention import PERSONAL, retire_inactive_customers, retired_customers
from spokeline.sources.files import read_tables

CUTOFF = dt.date(2023, 1, 1)


def test_persons_retire_with_all_their_records(spark):
    """Records 1 and 3 are one person, whose latest order is on 12 February."""
    t = fixture_tables(spark)
    created = t.customers.drop("created_at").selectExpr("*", "timestamp'2019-05-01' AS created_at")
    rows = {r.customer_id: r for r in retired_customers(t.replace(customers=created), dt.date(2020, 2, 13)).collect()}
    assert {k: (r.last_activity.isoformat(), r.retired, r.last_name) for k, r in rows.items()} == {
        1: ("2020-02-12", True, None),
        2: ("2020-02-29", False, "Kim"),
        3: ("2020-02-12", True, None),
        4: ("2020-03-01", False, "Roe"),
    }
    assert all(rows[3][c] is None for c in PERSONAL)


def test_table_and_summaries_are_written_anew(spark, scratch):
    t = read_tables(spark, f"{data_root()}/sf0.001")

    def run(tables, name):
        return retire_inactive_customers(
            spark, tables, CUTOFF, "2022-05", "2022-06", f"{scratch}/{name}/customers.parquet", f"{scratch}/{name}/months"
        )

    got = run(t, "once").collect()
    assert len(got) == t.customers.count() and {r.retired for r in got} == {True, False}
    written = spark.read.parquet(f"{scratch}/once/customers.parquet")
    assert written.columns == t.customers.columns
    assert sorted(os.listdir(f"{scratch}/once/months")) == ["2022-05.xml", "2022-06.xml"]

    period = Period("2022-05-01", "2022-06-30")
    figures = ["customer_id", "brand_name", "bicycles_purchased", "order_value"]
    before, after = (customer_brand_report(x, period).select(*figures).collect() for x in (t, t.replace(customers=written)))
    assert_same_rows(after, before, "customer figures")

    run(t.replace(customers=written), "twice")
    assert_same_rows(spark.read.parquet(f"{scratch}/twice/customers.parquet").collect(), written.collect(), "second run")
    with pytest.raises(FileExistsError):
        run(t, "once")
