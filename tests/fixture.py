"""A small hand-worked shop: eight orders around February 2020, with a zip code
with a leading zero, two customer records of one person, an order without a
customer, orders without lines, a product name and a brand that need XML
escaping, a store with sales but no staff and a store with staff but no sales.
All names and addresses are made up for the tests."""

import datetime as dt
from decimal import Decimal as D

from spokeline.model import Tables
from spokeline.sources.files import declared_schema

T0 = dt.datetime(2020, 3, 5, tzinfo=dt.timezone.utc)
PERIOD = ("2020-02-01", "2020-02-29")

CUSTOMERS = [
    (1, "Ann", "Lee", "1 Elm St", "Aton", "NY", "01234"),
    (2, "Bo", "Kim", "2 Oak St", "Bton", "CA", "90001"),
    (3, "Ann", "Lee", "1 Elm St", "Aton", "NY", "01234"),
    (4, "Cy", "Roe", "4 Ash St", "Cton", "TX", "75001"),
]
ORDERS = [
    (1, 4, 1, "2020-01-31"),
    (2, 1, 1, "2020-02-01"),
    (3, 2, 2, "2020-02-29"),
    (4, 3, 3, "2020-02-10"),
    (5, 2, 1, "2020-02-15"),
    (6, 4, 1, "2020-03-01"),
    (7, None, 2, "2020-02-20"),
    (8, 1, 1, "2020-02-12"),
]
ITEMS = [
    (1, 1, 1, "100.00", "0.00"),
    (2, 1, 2, "100.00", "0.10"),
    (2, 2, 1, "200.00", "0.00"),
    (3, 2, 3, "200.00", "0.05"),
    (4, 3, 1, "50.00", "0.00"),
    (6, 4, 1, "80.00", "0.00"),
    (7, 3, 2, "50.00", "0.20"),
]
PRODUCTS = [(1, "Old", 1, 1), (2, "New", 1, 2), (3, "Mini <3", 2, 2), (4, "Late", 2, 1), (5, "Unsold", 2, 1)]
BRANDS = [(1, "Alpha"), (2, "B&B")]
CATEGORIES = [(1, "Road"), (2, "Kids")]
STORES = [(1, "North", "Aton"), (2, "South", "Bton"), (3, "Kiosk", "Cton"), (4, "Idle", "Dton")]
STAFFS = [(1, 1), (2, 1), (3, 2), (4, 4)]


def fixture_tables(spark, items=ITEMS, stores=STORES, staffs=STAFFS, orders=ORDERS) -> Tables:
    def day(s):
        return dt.date.fromisoformat(s)

    rows = {
        "customers": [(c[0], c[1], c[2], None, None, c[3], c[4], c[5], c[6], T0) for c in CUSTOMERS],
        "store_orders": [(o[0], o[1], o[2], None, 4, day(o[3]), None, None, T0) for o in orders],
        "order_items": [
            (oid, n + 1, pid, q, D(p) if p is not None else None, D(d) if d is not None else None, T0)
            for n, (oid, pid, q, p, d) in enumerate(items)
        ],
        "products": [(p[0], p[1], p[2], p[3], 2020, D("1.00")) for p in PRODUCTS],
        "brands": BRANDS,
        "categories": CATEGORIES,
        "stores": [(s[0], s[1], s[2], "ST", "00000") for s in stores],
        "staffs": [(s[0], s[1], "F", "L", "e@x", True, None, dt.date(2019, 1, 1)) for s in staffs],
    }
    return Tables(**{name: spark.createDataFrame(r, declared_schema(name)) for name, r in rows.items()})
