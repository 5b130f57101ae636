"""Values at exact places of a sorted column, and scores of few or no customers."""

import datetime as dt
import random

from fixture import fixture_tables
from spokeline.plans.scores import customer_value_scores, values_at


def test_values_at_places(spark):
    rng = random.Random(5)
    values = [rng.choice([0, 0, 0, rng.randrange(1000)]) for _ in range(3000)]
    rows = spark.createDataFrame(list(enumerate(values)), "k int, v int").repartition(7)
    places = [1, 2, 1500, 1501, 2999, 3000]
    assert values_at(rows, "v", "k", places) == [sorted(values)[p - 1] for p in places]


def test_scores_of_four_customers(spark):
    rows = customer_value_scores(fixture_tables(spark)).collect()
    scores = {r.customer_id: (r.last_order_date, r.orders, int(r.net_value), *r[4:]) for r in rows}
    assert scores == {
        1: (dt.date(2020, 2, 12), 2, 380, 2, 2, 3),
        2: (dt.date(2020, 2, 29), 2, 570, 3, 2, 4),
        3: (dt.date(2020, 2, 10), 1, 50, 1, 1, 1),
        4: (dt.date(2020, 3, 1), 2, 180, 4, 2, 2),
    }


def test_no_customers(spark):
    assert customer_value_scores(fixture_tables(spark, orders=[(1, None, 1, "2020-01-31")])).count() == 0
