"""Phrases against a plain count of all runs of words. All texts are made up."""

import os
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from spokeline.llm.phrases import collocations, frequent_phrases


def expected(rows, least, top=2000):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        several = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        covered = {
            p[k : k + size]
            for p, a in several.items()
            for size in range(2, len(p))
            for k in range(len(p) - size + 1)
            if 100 * a >= 80 * f[p[k : k + size]]
        }
        scored = []
        for p, a in several.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def made_rows():
    rng = random.Random(3)
    fixed = ["New  York", "new york City", "a b a b a", "tea\tfor two", "Zürich, See", "x\x00y z\x1cq", "é É é"]
    rows = [(None, None), ("en", ""), ("en", " .\n, "), ("", "one two"), ("en", "word " * 50_000)]
    for _ in range(400):
        text = " ".join(rng.choice(fixed) if rng.random() < 0.4 else rng.choice("abcdefgh") for _ in range(30))
        rows.append((rng.choice(["en", "de", None]), text + rng.choice(["", ".", "?\r\n", " "])))
    return rows + rows[-20:]


@pytest.mark.parametrize("print_bits", [64, 9])
def test_phrases_equal_plain_counts(spark, scratch, print_bits):
    """With fingerprints of 9 bits nearly all are shared by different phrases."""
    rows = made_rows()
    table = [(lang, text, "x", 1, 2) for lang, text in rows]
    spark.createDataFrame(table, "lang string, text string, row string, n int, print int").repartition(3).write.parquet(f"{scratch}/docs")
    found = collocations(frequent_phrases(spark.read.parquet(f"{scratch}/docs"), print_bits=print_bits), top=40)
    assert sorted(map(tuple, found.collect())) == expected(rows, 30, top=40)


def test_phrases_of_the_odd_table(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet")
    table = pq.read_table(path, columns=["lang", "text"])
    found = collocations(frequent_phrases(spark.read.parquet(path)))
    assert sorted(map(tuple, found.collect())) == expected(list(zip(*(c.to_pylist() for c in table.columns))), 30)


def test_no_documents(spark, scratch):
    spark.createDataFrame([], "lang string, text string").write.parquet(f"{scratch}/none")
    assert collocations(frequent_phrases(spark.read.parquet(f"{scratch}/none"))).collect() == []


def test_scores_of_very_large_counts_are_exact(spark):
    """2,000,000 times these counts exceeds 64 bits."""
    a, b = 4_000_000_000_000_000_001, 4_000_000_000_000_000_003
    rows = [("en", "", 0, 2 * b), ("en", "u", 1, a), ("en", "v", 1, b), ("en", "u v", 2, a - 1)]
    found = collocations(spark.createDataFrame(rows, "lang string, phrase string, size int, n bigint")).first()
    assert found.score == 2_000_000 * (a - 1) // (a + b)
