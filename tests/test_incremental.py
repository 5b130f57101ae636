"""Tables merged load by load (with a backfill, daily runs and a rerun) equal the batch result."""

import datetime as dt
import os

import pytest

from conftest import data_root
from helpers import assert_same_rows, duckdb_rows
from spokeline.plans import incremental as I
from spokeline.sources.files import read_tables

# Each line as its first-arriving (earliest-loaded) copy.
FIRST_SALE_SQL = """
WITH l AS (SELECT order_id, item_id, product_id FROM order_items
           QUALIFY row_number() OVER (PARTITION BY order_id, item_id ORDER BY loaded_at) = 1)
SELECT l.product_id, MIN(o.order_date), MAX(o.order_date)
FROM store_orders o JOIN l ON l.order_id = o.order_id
WHERE l.product_id IS NOT NULL GROUP BY l.product_id
"""

STORE_CUSTOMER_DAY_SQL = """
WITH l AS (SELECT order_id, item_id, quantity, list_price, discount FROM order_items
           QUALIFY row_number() OVER (PARTITION BY order_id, item_id ORDER BY loaded_at) = 1),
per_order AS (
  SELECT o.order_id, o.store_id, o.customer_id, o.order_date, COUNT(l.item_id) AS n,
         SUM(l.quantity * l.list_price * (1 - l.discount)) AS net
  FROM store_orders o LEFT JOIN l ON l.order_id = o.order_id GROUP BY ALL)
SELECT store_id, customer_id, order_date, CAST(COUNT(*) AS BIGINT), CAST(SUM(GREATEST(n, 1)) AS BIGINT), SUM(net)
FROM per_order GROUP BY ALL
"""


def _schedule(t, state, merge):
    first, last = I.load_days(t)
    mid = first + (last - first) // 2
    merge(t, state, first, mid - dt.timedelta(days=1))
    for k in range(4):
        merge(t, state, mid + dt.timedelta(days=k))
    merge(t, state, mid + dt.timedelta(days=2))  # a rerun of an earlier load
    merge(t, state, mid + dt.timedelta(days=4), last)


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_first_sale_dates(spark, scratch, data_set):
    root = f"{data_root()}/{data_set}"
    t = read_tables(spark, root)
    _schedule(t, f"{scratch}/state", I.first_sale_dates_merge)
    assert_same_rows(I.first_sale_dates(spark, f"{scratch}/state").collect(), duckdb_rows(root, FIRST_SALE_SQL), data_set)


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_store_customer_day_sales(spark, scratch, data_set):
    root = f"{data_root()}/{data_set}"
    t = read_tables(spark, root)
    _schedule(t, f"{scratch}/state", I.store_customer_sales_merge)
    got = I.store_customer_day_sales(spark, f"{scratch}/state").collect()
    assert_same_rows(got, duckdb_rows(root, STORE_CUSTOMER_DAY_SQL), data_set)


@pytest.mark.parametrize(
    "merge, table",
    [(I.first_sale_dates_merge, I.first_sale_dates), (I.store_customer_sales_merge, I.store_customer_day_sales)],
)
def test_merging_a_day_again_changes_nothing(spark, scratch, merge, table):
    """Whether the day came in a backfill or in a run of its own."""
    t = read_tables(spark, f"{data_root()}/sf0.001")
    first, last = I.load_days(t)
    state = f"{scratch}/state"
    merge(t, state, first, last - dt.timedelta(days=1))
    merge(t, state, last)
    before = table(spark, state).collect()
    for day in (first, first + (last - first) // 2, last - dt.timedelta(days=1), last):
        merge(t, state, day)
    merge(t, state, last - dt.timedelta(days=40), last - dt.timedelta(days=20))
    assert_same_rows(table(spark, state).collect(), before, "merged again")


def test_unreadable_state_is_an_error(spark, scratch):
    """A damaged state must not pass for a first run."""
    t = read_tables(spark, f"{data_root()}/sf0.001")
    first, _ = I.load_days(t)
    os.makedirs(f"{scratch}/state/arrived_orders")
    with open(f"{scratch}/state/arrived_orders/part-0.parquet", "w") as f:
        f.write("deliberately damaged for this test")
    with pytest.raises(Exception):
        I.first_sale_dates_merge(t, f"{scratch}/state", first, first + dt.timedelta(days=400))
