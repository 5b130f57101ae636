"""Near-copies of vectors against all pairs in double precision."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from spokeline.llm.vector_copies import quantised_products, vector_copies


def expected(rows, least=0.98):
    """``(id, links, smallest id of the group)`` per row."""
    spaces = defaultdict(list)
    for k, (_, v, label) in enumerate(rows):
        if label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v):
            spaces[label, len(v)].append(k)
    links, group = [0] * len(rows), list(range(len(rows)))
    for members in spaces.values():
        x = np.array([rows[k][1] for k in members], float)
        x /= np.abs(x).max(axis=1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        linked = x @ x.T >= least
        np.fill_diagonal(linked, True)
        label = np.arange(len(members))
        while True:
            new = np.array([label[row].min() for row in linked])
            if (new == label).all():
                break
            label = new
        for k, n, first in zip(members, linked.sum(axis=1) - 1, label):
            links[k], group[k] = int(n), members[first]
    ids = defaultdict(list)
    for k, g in enumerate(group):
        ids[g].append(rows[k][0])
    smallest = {g: min((i for i in found if i is not None), default=None) for g, found in ids.items()}
    return Counter((rows[k][0], links[k], smallest[g]) for k, g in enumerate(group)), len(ids)


def made_rows():
    """Groups of all sizes around the threshold, a chain, copies, scaled copies and vectors that can't be compared."""
    rng = np.random.default_rng(11)
    rows = []
    for size, spread in ((300, 0.14), (40, 0.2), (5, 0.1), (2, 0.199)):
        centre = rng.normal(size=16)
        centre /= np.linalg.norm(centre)
        noise = rng.normal(size=(size, 16))
        noise *= spread / np.linalg.norm(noise, axis=1, keepdims=True)
        rows += [(c + centre).tolist() for c in noise]
    rows += [[math.cos(k / 6), math.sin(k / 6)] + [0.0] * 14 for k in range(20)]
    rows += rng.normal(size=(300, 16)).tolist()
    table = [(1000 - k, v, int(rng.integers(3))) for k, v in enumerate(rows)]
    table += [(5000, [x * 1e-200 for x in rows[0]], 1), (5001, [x * 1e200 for x in rows[0]], 1)] + table[:30] + [(None, rows[1], 1)]
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [math.inf] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    return table + [(6000 + k, v, 1) for k, v in enumerate(odd)] + [(7000, rows[0], None), (None, None, None)]


@pytest.mark.parametrize("tile_rows", [20, 4096])
def test_links_equal_all_pairs(spark, scratch, tile_rows):
    rows = made_rows()
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id bigint, embedding array<double>, label int, row string, unit int")
    table.repartition(4).write.parquet(f"{scratch}/vectors")
    found = vector_copies(spark.read.parquet(f"{scratch}/vectors"), tile_rows=tile_rows).collect()
    groups, n_groups = expected(rows)
    assert Counter((r.id, r.n_links, r.component_id) for r in found) == groups
    assert sum(r.kept for r in found) == n_groups


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_links_of_given_tables(spark, name):
    path = os.path.join(os.environ["TEST_DATA_DIR"], name, "embeddings.parquet")
    table = pq.read_table(path, columns=["vec_id", "embedding", "label"])
    found = vector_copies(spark.read.parquet(path)).collect()
    assert Counter((r.id, r.n_links, r.component_id) for r in found) == expected(list(zip(*(c.to_pylist() for c in table.columns))))[0]


def test_no_vectors(spark, scratch):
    spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int").write.parquet(f"{scratch}/none")
    assert vector_copies(spark.read.parquet(f"{scratch}/none")).collect() == []


def test_quantised_products_stay_within_their_errors():
    rng = np.random.default_rng(2)
    for size in (2, 16, 1500):
        units = rng.standard_cauchy((60, size))
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        scales = np.abs(units).max(axis=1) / 127
        codes = np.rint(units / scales[:, None]).astype(np.int8)
        errors = np.linalg.norm(units - codes * scales[:, None], axis=1)
        tile = {"codes": codes.tobytes(), "scales": scales.tobytes(), "errors": errors.tobytes()}
        products, bounds = quantised_products(tile, tile)
        assert (np.abs(products - units @ units.T) <= bounds + 1e-6).all()
