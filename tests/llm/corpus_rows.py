"""Small corpora for tests. All texts, including credentials and insults, are made up."""

import os
import random

import pyarrow.parquet as pq

SCHEMA = "doc_id bigint, text string, row string, key bigint, id string"
WORDS = "the of and a to in is it for on Paris river École stone, light. zwölf run blue key door".split()


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 99)) for _ in range(n))


def odd_documents():
    """Texts with nulls, blanks, repeats, near-copies, one very long text; extra columns clash with inner names."""
    rng = random.Random(7)
    base = [sentence(rng, n) for n in (3, 4, 12, 60, 200, 900)]
    texts = [None, "", " ", "\n\t ", "one", "One", "ONE  two", "one\x0btwo", "É a b  c d e"]
    texts += base + [t.replace(" ", "  \n", 5) for t in base] + [t + " tail" for t in base] + [base[4].upper()]
    texts.append(sentence(rng, 40_000))
    long = base[5].split()
    texts += [" ".join(long[k:] + long[:k]) for k in range(0, 12, 3)]
    rows = [(100 - i, t, "x", 1, "y") for i, t in enumerate(texts)]
    return rows + [rows[12], rows[12], (None, "one", None, None, None), (None, None, None, None, None), (95, "other", "x", 1, "y")]


def table_texts(name):
    """``(doc_id, text)`` of a given document table."""
    t = pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], name, "documents.parquet"), columns=["doc_id", "text"])
    return list(zip(t["doc_id"].to_pylist(), t["text"].to_pylist()))
