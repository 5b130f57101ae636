"""Connected components against union-find, and the number of rounds for a long chain."""

import random

import pytest

from conftest import data_root
from spokeline.jobs import orders_in_period
from spokeline.operators import components
from spokeline.operators.components import connected_components


def expected(links):
    parent = {}

    def root(k):
        while parent.setdefault(k, k) != k:
            k = parent[k]
        return k

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {k: root(k) for k in parent if root(k) != k}


def test_random_links_and_a_hub(spark):
    rng = random.Random(2)
    links = [(rng.randint(0, 400), rng.randint(0, 400)) for _ in range(250)] + [(900, k) for k in range(500, 700)]
    out = connected_components(spark.createDataFrame([*links, (None, 5), (3, 3)], "a long, b long")).collect()
    assert {r.node: r.component for r in out} == expected(links) and len(out) == len(expected(links))


def test_chain_of_a_thousand_takes_few_rounds(spark, monkeypatch):
    rounds = []
    store = components.store
    monkeypatch.setattr(components, "store", lambda df, label: rounds.append(label) or store(df, label))
    order = list(range(1000))
    random.Random(4).shuffle(order)
    out = connected_components(spark.createDataFrame(list(zip(order, order[1:])), "a long, b long"))
    assert {r.node: r.component for r in out.collect()} == dict.fromkeys(range(1, 1000), 0)
    assert len(rounds) <= 20


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("period", [("", ""), ("", None), (None, "")])
def test_empty_dates_are_malformed(spark, period):
    with pytest.raises(ValueError):
        orders_in_period(spark, f"{data_root()}/sf0.001", *period)
