"""Exact and near copies against brute-force versions."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus_rows import SCHEMA, odd_documents, table_texts

from spokeline.llm.exact_copies import exact_copies
from spokeline.llm.near_copies import buckets_of, near_copies


def smallest(ids):
    return min((i for i in ids if i is not None), default=None)


def exact_expected(rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    out = Counter()
    for ids in groups.values():
        keep = smallest(ids)
        for i in ids:
            out[i, keep, len(ids)] += 1
    return out, len(groups)


def near_expected(rows, shingle, percent):
    sets = []
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[k : k + shingle]) for k in range(max(1, len(w) - shingle + 1))} if w else set())
    parent = list(range(len(rows)))

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            if root(a) != root(b) and sets[a] and sets[b]:
                both = len(sets[a] & sets[b])
                if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                    parent[root(a)] = root(b)
    groups = defaultdict(list)
    for k in range(len(rows)):
        groups[root(k)].append(rows[k][0])
    out = Counter((rows[k][0], len(sets[k]), smallest(groups[root(k)])) for k in range(len(rows)))
    return out, len(groups)


def given(spark, name):
    if name == "made":
        rows = odd_documents()
        path = None
        return spark.createDataFrame(rows, SCHEMA), [r[:2] for r in rows]
    path = os.path.join(os.environ["TEST_DATA_DIR"], name, "documents.parquet")
    return spark.read.parquet(path), table_texts(name)


@pytest.mark.parametrize("name", ["made", "odd", "sf0.01"])
def test_exact_copies_equal_grouping_by_text(spark, name):
    df, rows = given(spark, name)
    out = exact_copies(df).collect()
    expected, n_groups = exact_expected(rows)
    assert Counter((r.id, r.keep_id, r.group_size) for r in out) == expected
    assert sum(r.kept for r in out) == n_groups
    assert all(r.id == r.keep_id for r in out if r.kept)


def test_exact_copies_with_a_crowded_filter(spark):
    """False matches of the filter cost work but change nothing."""
    df, rows = given(spark, "made")
    out = exact_copies(df, prefix_chars=2, filter_bits=8).collect()
    assert Counter((r.id, r.keep_id, r.group_size) for r in out) == exact_expected(rows)[0]


@pytest.mark.parametrize("name", ["made", "odd"])
def test_near_copies_equal_all_pairs(spark, name):
    df, rows = given(spark, name)
    out = near_copies(df, shingle=4, percent=80).collect()
    expected, n_groups = near_expected(rows, 4, 80)
    assert Counter((r.id, r.n_shingles, r.component_id) for r in out) == expected
    assert sum(r.kept for r in out) == n_groups


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_copies(none).count() == 0
    assert near_copies(none).count() == 0


def test_near_copies_in_small_blocks(spark, monkeypatch):
    """Buckets dealt into many blocks give the same groups."""
    monkeypatch.setattr("spokeline.llm.near_copies.BLOCK", 2)
    df, rows = given(spark, "made")
    out = near_copies(df, shingle=4, percent=60).collect()
    assert Counter((r.id, r.n_shingles, r.component_id) for r in out) == near_expected(rows, 4, 60)[0]


def test_small_sets_at_the_threshold_always_share_a_bucket():
    """Every pair of sets with one of them small: ``least`` shared elements are just enough for 80 %."""
    rng = np.random.default_rng(5)
    no_bands = np.empty(0, np.uint64)
    for size in range(1, 21):
        for other in range(size, 26):
            least = -(-80 * (size + other) // 180)
            if least > size:
                continue
            for _ in range(40):
                drawn = rng.integers(0, 2**64, size + other - least, np.uint64)
                a, b = np.sort(drawn[:size]), np.sort(drawn[size - least :])
                assert np.intersect1d(buckets_of(a, no_bands, 80), buckets_of(b, no_bands, 80)).size
