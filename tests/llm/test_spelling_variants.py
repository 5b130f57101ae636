"""Spelling variants against a comparison of all words. All texts are made up."""

import random
import re
from collections import Counter

import pytest

from spokeline.llm.spelling_variants import near_words, one_apart, spelling_variants


def neighbours(word, letters):
    cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    shorter = {a + b[1:] for a, b in cuts if b}
    return (shorter | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def expected(texts, shortest=5, least=3, times=2):
    counts = Counter()
    for text in texts:
        counts.update(re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    words = {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}
    letters = set("".join(words))
    near = {w: neighbours(w, letters) & words.keys() for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= times * words[w] else None
    out = []
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, words[w], len(near[w]), words.get(form[w])))
    return sorted(out)


def made_texts():
    rng = random.Random(4)
    known = ["".join(rng.choice("eainsÉßÿ÷xq") for _ in range(rng.randint(4, 8))) for _ in range(60)]
    words = []
    for w in known:
        for _ in range(12):
            k = rng.randrange(len(w))
            words += [rng.choice([w[:k] + w[k + 1 :], w[:k] + "e" + w[k:], w[:k] + "S" + w[k + 1 :], w])] * rng.randint(1, 9)
    words += ["chain"] * 3 + ["chains"] * 6 + ["chainss"] * 12 + ["chainsss"] * 24 + ["chainssss"] * 48 + ["chainsssss"] * 96
    words += ["a" * 60_000, "a" * 60_001] * 3 + ["a" * 60_003] * 3
    rng.shuffle(words)
    return [None, "", "1 2 3 _", *(" ".join(words[k : k + 50]) for k in range(0, len(words), 50))]


def test_variants_equal_comparison_of_all_words(spark):
    texts = made_texts()
    rows = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    long_ones = [t for t in texts if t and "a" * 60_000 in t]
    found = sorted(map(tuple, spelling_variants(rows).collect()))
    others = [r for r in found if len(r[0]) < 100]
    assert others == expected([re.sub("a{60000,}", " ", t or "") for t in texts]) and long_ones
    assert [(len(r[0]), r[4]) for r in found if len(r[0]) > 100] == [(60_000, 1), (60_001, 1), (60_003, 0)]


@pytest.mark.parametrize("most", [3, 40])
def test_branches_and_blocks_of_any_size_find_the_same(spark, most):
    """Few words to a task need deep branches; permutations of the same letters fill one shape with many words."""
    rng = random.Random(9)
    words = {"".join(rng.sample("esnia", 5)) for _ in range(80)} | {"".join(rng.choices("eans", k=5)) for _ in range(150)}
    counts = {w: rng.randint(1, 9) for w in words}
    found = {r.word: (r.n_near, r.near_n, r.near) for r in near_words(spark.createDataFrame(list(counts.items()), "word string, n bigint"), most).collect()}
    for w in words:
        near = sorted((-counts[v], v) for v in words if one_apart(w, v))
        assert found.get(w) == ((len(near), -near[0][0], near[0][1]) if near else None)


def test_one_apart():
    letters = "ab"
    words = ["", "a", "b", "ab", "ba", "aa", "aab", "aba", "abab", "baba", "abba"]
    for a in words:
        assert [one_apart(a, b) for b in words] == [b in neighbours(a, letters) for b in words]


def test_no_texts(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []
