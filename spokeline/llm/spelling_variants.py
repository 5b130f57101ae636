"""Rare spellings of frequent words: words that are one letter apart, and the form that each stands for.

Words are arranged in a trie by how often they have the letters of a first group, of a second one and so
on. One inserted, deleted or replaced letter makes at most one of these counts greater by one and
one of them less. So a search goes down the trie along a word's own counts, may spend one surplus and one
deficit, and compares the word with those at the leaves that it reaches.

The trie is spread over tasks by its upper levels, as many as it takes for no branch to hold too many words.
Each word is sent to the branches that its budget can reach.
"""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.llm.corpus import runs, slices
from spokeline.operators.stored import store

RUN = rb"((?:[A-Za-z]|\xC3[\x80-\xBF])+)"  # A-Z, a-z and U+00C0 to U+00FF in UTF-8
# Frequent letters have a group of their own; all others share the last one.
GROUPS = ["e", "a", "i", "n", "s", "r", "t", "o", "l", "u", "d", "c", "mp", "gh", "bvfw", "kjqxyz", ""]
MOST = 50_000  # letters of a group that are told apart; greater counts are all alike


def shape(word: str) -> str:
    """How many letters of each group a word has, as one character each."""
    counts = [sum(map(word.count, group)) for group in GROUPS[:-1]]
    return "".join(chr(48 + min(n, MOST)) for n in [*counts, len(word) - sum(counts)])


def word_counts(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, n)``: how often each run of letters occurs in the texts, with A-Z lower-cased."""

    def run(batches):
        import re

        import pyarrow as pa

        letters = re.compile(RUN)
        for whole in batches:
            for batch in slices(whole, "text"):
                found = Counter()
                for text in batch.column("text").to_pylist():
                    found.update(letters.findall((text or b"").lower()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(found), pa.binary()).cast(pa.string()), pa.array(list(found.values()), pa.int64())], names=["word", "n"]
                )

    counted = texts.select(F.col(text_col).cast("binary").alias("text")).mapInArrow(run, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _with_shape(words: DataFrame) -> DataFrame:
    def run(batches):
        import pyarrow as pa

        for b in batches:
            yield b.append_column("shape", pa.array(list(map(shape, b.column("word").to_pylist())), pa.string()))

    return words.select("word", "n").mapInArrow(run, "word string, n bigint, shape string")


def near_shapes(counts: str) -> set[str]:
    """All shapes with at most one count greater by one and at most one less."""
    more = [counts] + [counts[:k] + chr(ord(c) + 1) + counts[k + 1 :] for k, c in enumerate(counts)]
    less = [(k, m[:k] + chr(ord(c) - 1) + m[k + 1 :]) for m in more for k, c in enumerate(m) if c > "0"]
    return {*more, *(shape for _, shape in less)}


def one_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = 0
    while k < len(a) and a[k] == b[k]:
        k += 1
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def reached_leaves(trie: dict, counts: str) -> list:
    """Words whose counts can be reached from ``counts`` with one surplus and one deficit."""
    found = []
    open_nodes = [(trie, 0, 1, 1)]
    while open_nodes:
        node, level, surplus, deficit = open_nodes.pop()
        if level == len(counts):
            found += node
            continue
        own = ord(counts[level])
        for count, below in ((own, node.get(own)), (own + 1, surplus and node.get(own + 1)), (own - 1, deficit and node.get(own - 1))):
            if below:
                open_nodes.append((below, level + 1, surplus - (count > own), deficit - (count < own)))
    return found


def _search(branches: DataFrame, depth: int) -> DataFrame:
    """``(word, n_near, least, form)`` of words near others in a branch; ``least`` is minus the greatest count, for the form with it."""

    def run(batches):
        import pyarrow as pa

        for rows in runs(batches, ["branch", "block"]):
            words = list(zip(*(rows.column(c).to_pylist() for c in ("word", "n", "shape", "home"))))
            trie: dict = {}
            for word, n, counts, home in words:
                if home:
                    node = trie
                    for c in counts[:-1]:
                        node = node.setdefault(ord(c), {})
                    node.setdefault(ord(counts[-1]), []).append((word, n, counts[:depth]))
            same_shape = defaultdict(list)
            for word, n, counts, home in words:
                if not home:
                    same_shape[counts].append((word, n))
            near: dict = {}

            def add(word, n, form):
                count, best = near.get(word, (0, (0, "")))
                near[word] = count + 1, min(best, (-n, form))

            for counts, guests in same_shape.items():
                leaves = reached_leaves(trie, counts)
                for word, n in guests:
                    for other, times, branch in leaves:
                        # Within a branch two words meet twice.
                        if (branch != counts[:depth] or other > word) and one_apart(word, other):
                            add(word, times, other)
                            add(other, n, word)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(near), pa.string()), pa.array([c for c, _ in near.values()], pa.int64()),
                 pa.array([b[0] for _, b in near.values()], pa.int64()), pa.array([b[1] for _, b in near.values()], pa.string())],
                names=["word", "n_near", "least", "form"],
            )

    return branches.mapInArrow(run, "word string, n_near bigint, least bigint, form string")


def near_words(words: DataFrame, most: int = 10_000) -> DataFrame:
    """``(word, n_near, near_n, near)`` for words with others one letter apart: how many, and the most frequent one.

    ``words`` is ``(word, n)`` with each word once, at best read from a table. A task searches ``most`` words at a time.
    """
    shaped = store(_with_shape(words), "word-shapes").rows
    shapes = store(shaped.groupBy("shape").agg(F.count(F.lit(1)).alias("size")), "shapes").rows

    def sizes(depth: int) -> DataFrame:
        return shapes.groupBy(F.substring("shape", 1, depth).alias("key")).agg(F.sum("size").alias("size"))

    depth = next((d for d in range(1, len(GROUPS)) if not sizes(d).where(F.col("size") > most).take(1)), len(GROUPS))
    # Even whole shapes may have too many words: these branches are dealt into blocks, and searched block by block.
    keys = store(sizes(depth).select("key", F.expr(f"(size + {most} - 1) div {most}").alias("blocks")), "branches").rows

    def reach(batches):
        import pyarrow as pa

        for b in batches:
            pairs = [(key, other) for key in b.column("key").to_pylist() for other in near_shapes(key) if other >= key]
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.string()) for k in (0, 1)], names=["key", "other"])

    reached = keys.select("key").mapInArrow(reach, "key string, other string")
    reached = store(reached.join(keys.toDF("other", "blocks"), "other"), "reached-branches").rows
    keyed = shaped.withColumn("key", F.substring("shape", 1, depth))
    homes = keyed.join(keys, "key").select(
        F.xxhash64("key").alias("branch"), F.expr("pmod(xxhash64(word), blocks)").alias("block"), "word", "n", "shape", F.lit(True).alias("home")
    )
    guests = keyed.join(reached, "key").select(
        F.xxhash64("other").alias("branch"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block"),
        "word", "n", "shape", F.lit(False).alias("home"),
    )
    branches = homes.union(guests).repartition("branch", "block").sortWithinPartitions("branch", "block")
    found = _search(branches, depth).groupBy("word")
    best = found.agg(F.sum("n_near").alias("n_near"), F.min(F.struct("least", "form")).alias("best"))
    return best.select("word", "n_near", (-F.col("best.least")).alias("near_n"), F.col("best.form").alias("near"))


def followed(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for ``(word, form)``: the last word that forms lead to. Each round doubles the steps taken."""
    steps = store(forms.toDF("word", "root"), "word-forms")
    while True:
        further = steps.rows.toDF("root", "next")
        after = store(
            steps.rows.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "word-forms",
        )
        steps.discard()
        if after.rows.where("moved").isEmpty():
            return after.rows.select("word", "root")
        steps = after._replace(rows=after.rows.select("word", "root"))


def spelling_variants(docs: DataFrame, shortest: int = 5, least: int = 3, times: int = 2, text_col: str = "text") -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each word of ``shortest`` letters or more that occurs ``least`` times.

    ``n_near`` words are one inserted, deleted or replaced letter away. The most frequent of them (of equal ones the first in
    code-point order) is the word's ``form`` if it occurs ``times`` as often as the word or more, else that is
    null. ``root`` is where forms lead in the end, the word itself if it has none. Words are runs of the letters A-Z, a-z
    and U+00C0 to U+00FF, with A-Z lower-cased. Null texts have no words, repeated rows count as often as they
    occur, an empty table gives no rows.
    """
    counted = word_counts(docs, text_col).where((F.char_length("word") >= shortest) & (F.col("n") >= least))
    words = store(counted, "words").rows
    near = near_words(words)
    is_form = F.col("near_n") >= F.col("n") * times
    with_forms = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n"),
    )
    with_forms = store(with_forms, "words-with-forms").rows
    roots = followed(with_forms.where("form is not null").select("word", "form"))
    return with_forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
