"""Benchmark passages against a search at every position."""

import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from corpus_rows import SCHEMA, odd_documents, table_texts

from spokeline.llm.benchmark_search import benchmark_passages, words_in

ITEMS = "item_id string, text string, row string"


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(docs, items, window=10):
    windows = {}
    for item, text in items:
        w = words(text)
        size = min(window, len(w))
        for k in range(len(w) - size + 1 if w else 0):
            windows.setdefault(tuple(w[k : k + size]), set()).add(item)
    sizes = {len(w) for w in windows}
    out = Counter()
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for size in sizes:
            for k in range(len(w) - size + 1):
                items_here = windows.get(tuple(w[k : k + size]))
                if items_here:
                    hit.update(range(k, k + size))
                    found |= items_here
        out[i, len(w), len(hit), tuple(sorted(found - {None}))] += 1
    return out


def found(df):
    return Counter((r.id, r.n_words, r.n, tuple(r.items)) for r in df.withColumn("n", words_in("ranges")).collect())


@pytest.mark.parametrize("part_bytes", [4 << 20, 150])
def test_made_passages(spark, part_bytes):
    docs = odd_documents()
    long = next(t for _, t, *_ in docs if t and len(t.split()) == 900).split()
    items = [("10", " ".join(long[50:75])), ("9", " ".join(long[70:90]).upper()), ("9", " ".join(long[700:712])),
             ("short", "One"), ("none", " .,! "), ("null", None), (None, " ".join(long[300:310])), ("absent", "no such words")]
    df = benchmark_passages(
        spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([(*i, "x") for i in items], ITEMS), part_bytes=part_bytes
    )
    assert found(df) == expected([d[:2] for d in docs], items)


@pytest.mark.parametrize("name", ["odd", "sf0.1"])
def test_given_tables(spark, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], name)
    items = pq.read_table(f"{root}/benchmark.parquet").to_pylist()
    items = [(None if i["item_id"] is None else str(i["item_id"]), i["text"]) for i in items]
    df = benchmark_passages(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    result = found(df)
    assert result == expected(table_texts(name), items)
    assert any(hit for _, _, hit, _ in result)


def test_empty_tables(spark):
    docs, none = spark.createDataFrame(odd_documents(), SCHEMA), spark.createDataFrame([], ITEMS)
    assert found(benchmark_passages(docs, none)) == expected([d[:2] for d in odd_documents()], [])
    assert benchmark_passages(spark.createDataFrame([], SCHEMA), none).count() == 0
