"""Estimates stay within their stated bounds of the exact values."""

import bisect

import pytest

from conftest import data_root
from helpers import duckdb_rows
from spokeline import jobs
from spokeline.plans import sql_equivalents as Q


@pytest.fixture(params=["sf0.01", "odd"])
def root(request):
    return f"{data_root()}/{request.param}"


def _within(est, exact, rel):
    if exact == 0:
        return est == 0
    return abs(est - exact) <= rel * exact


def test_customers_served_within_five_percent(spark, root):
    est = {r.store_id: r.approx_customers for r in jobs.approx_customers_served(spark, root).collect()}
    exact = dict(duckdb_rows(root, Q.EXACT_CUSTOMERS_SERVED_SQL))
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert _within(est[k], v, 0.05), (k, est[k], v)


def test_brand_reach_within_five_percent(spark, root):
    est = {r.brand_name: r.approx_customers for r in jobs.approx_brand_customer_reach(spark, root).collect()}
    exact = dict(duckdb_rows(root, Q.EXACT_BRAND_CUSTOMER_REACH_SQL))
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert _within(est[k], v, 0.05), (k, est[k], v)


def test_order_value_quantiles_within_rank_bound(spark, root):
    values = {}
    for store, _order, value in duckdb_rows(root, Q.ORDER_VALUES_SQL):
        values.setdefault(store, []).append(value)
    got = {r.store_id: r for r in jobs.approx_order_value_quantiles(spark, root).collect()}
    assert set(got) == set(values)
    for store, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[store].orders == n
        for q, v in ((0.5, got[store].p50), (0.9, got[store].p90)):
            rank = bisect.bisect_right(vs, v + 1e-9)
            # One rank of rounding: for small n no value lies strictly inside n * (q +/- 0.01).
            assert n * (q - 0.01) - 1 <= rank <= n * (q + 0.01) + 1, (store, q, v, rank, n)
            assert min(abs(v - x) for x in vs) < 1e-6


def test_heavy_products_bounds(spark, root):
    exact = dict(duckdb_rows(root, Q.PRODUCT_UNIT_SHARES_SQL))
    got = {r.product_id: r.share for r in jobs.approx_heavy_products(spark, root).collect()}
    for pid, share in exact.items():
        if share >= 0.01:
            assert pid in got
        if share < 0.009:
            assert pid not in got
    for pid, share in got.items():
        assert abs(share - exact[pid]) <= 0.001
