"""Pairs of products that share a basket, with a basket dealt over many blocks."""

from collections import Counter
from itertools import combinations

import pytest

from spokeline.plans.baskets import product_pairs


@pytest.mark.parametrize("block", [7, 1000])
def test_pairs_equal_plain_counts(spark, block):
    baskets = {1: range(150), 2: [3], 3: [5, 4], 4: range(140, 155), 5: [4, 5, 900]}
    rows = spark.createDataFrame([(o, p) for o, products in baskets.items() for p in products], "order_id bigint, product_id bigint")
    expected = Counter(pair for products in baskets.values() for pair in combinations(sorted(products), 2))
    got = product_pairs(rows, block).collect()
    assert len(got) == len(expected) and {(r.a, r.b): r.orders_together for r in got} == expected


def test_no_baskets(spark):
    assert product_pairs(spark.createDataFrame([], "order_id bigint, product_id bigint")).count() == 0
