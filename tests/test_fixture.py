"""The three reports, in both modes, on the hand-worked shop, with its variants."""

from decimal import Decimal as D

import pytest

from fixture import PERIOD, STORES, fixture_tables
from helpers import assert_same_rows
from spokeline.model import Period
from spokeline.plans.customers import customer_brand_report, customer_brand_report_compat

P = Period(*PERIOD)


def test_customer_report_compat(spark):
    got = customer_brand_report_compat(fixture_tables(spark), P).select(
        "full_name", "brand_name", "bicycles_purchased", "order_value"
    )
    assert_same_rows(
        got.collect(),
        [
            ("Ann Lee", "Alpha", 12, D("3300.00")),
            ("Ann Lee", "B&B", 9, D("690.00")),
            ("Bo Kim", "Alpha", 8, D("2200.00")),
            ("Bo Kim", "B&B", 6, D("460.00")),
        ],
    )


def test_customer_report_corrected(spark):
    got = customer_brand_report(fixture_tables(spark), P).select(
        "customer_id", "brand_name", "bicycles_purchased", "order_value"
    )
    assert_same_rows(got.collect(), [(1, "Alpha", 3, D("400.00")), (2, "Alpha", 3, D("600.00")), (3, "B&B", 1, D("50.00"))])


NEW_PRODUCTS = [
    ("New", "Alpha", "Kids", "North", 1),
    ("New", "Alpha", "Kids", "South", 3),
    ("Mini <3", "B&B", "Kids", "Kiosk", 1),
    ("Mini <3", "B&B", "Kids", "South", 2),
]


STORE_CORRECTED = [
    ("North", 2, 2, 1, D("380.0000")),
    ("North", 2, 2, 2, None),
    ("South", 1, 1, 2, D("570.0000")),
    ("South", 1, 1, None, D("80.0000")),
    ("Kiosk", 0, 1, 3, D("50.0000")),
    ("Idle", 1, 0, None, None),
]


@pytest.mark.parametrize("bad", [("2020-02-29", "2020-02-01"), ("2020-02-30", "2020-03-01"), ("2020", "2021"), ("2020-2-1", "2020-03-01")])
def test_malformed_or_reversed_period_is_rejected(bad):
    with pytest.raises(ValueError):
        Period(*bad)
