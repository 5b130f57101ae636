"""The forecast beats last year's figures, and later orders don't change it."""

import datetime as dt

import pytest
from conftest import data_root
from helpers import duckdb_rows
from spokeline.plans.forecast import month_factors, store_demand_forecast
from spokeline.sources.files import read_tables

UNITS_SQL = """
SELECT o.store_id, p.category_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month, SUM(l.quantity) AS units
FROM store_orders o
JOIN (SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY order_id, item_id ORDER BY loaded_at) = 1) l
  ON l.order_id = o.order_id
JOIN products p ON p.product_id = l.product_id
GROUP BY ALL HAVING SUM(l.quantity) IS NOT NULL
"""


@pytest.mark.parametrize("first", [dt.date(2025, 7, 1), dt.date(2024, 2, 1)])
def test_units_sold_and_accuracy(spark, first):
    root = f"{data_root()}/sf0.01"
    sold = {row[:3]: int(row[3]) for row in duckdb_rows(root, UNITS_SQL)}
    rows = store_demand_forecast(read_tables(spark, root), first).collect()
    assert len(rows) == len({r[:3] for r in rows}) == 40 * 9 * 6
    assert all(r.actual_units == sold.get((r.store_id, r.category_id, r.month), 0) for r in rows)
    last_year = [sold.get((r.store_id, r.category_id, r.month.replace(year=r.month.year - 1)), 0) for r in rows]
    error = sum((r.forecast_units - r.actual_units) ** 2 for r in rows)
    assert min(r.forecast_units for r in rows) >= 0
    assert error <= 0.85**2 * sum((n - r.actual_units) ** 2 for n, r in zip(last_year, rows))


def test_later_orders_do_not_matter(spark):
    t = read_tables(spark, f"{data_root()}/odd")
    first = dt.date(2025, 7, 1)
    earlier = t.replace(store_orders=t.store_orders.where(t.store_orders.order_date < first))
    got = [{r[:3]: r.forecast_units for r in store_demand_forecast(x, first).collect()} for x in (t, earlier)]
    assert got[0] == got[1]
    nothing = store_demand_forecast(t.replace(store_orders=t.store_orders.limit(0)), first).collect()
    assert nothing and {(r.forecast_units, r.actual_units) for r in nothing} == {(0.0, None)}


def test_factors_carry_growth_and_season_on():
    doubling = {age: 2 * 2 ** (-((age - 1) // 12)) * (3 if age % 12 == 0 else 1) for age in range(1, 37)}
    factors = month_factors(doubling)
    assert factors[0] == pytest.approx(36 / 14 * 2 ** (6.5 / 12)) and factors[1] == pytest.approx(12 / 14 * 2 ** (7.5 / 12))
    assert month_factors({}) == [1.0] * 6
