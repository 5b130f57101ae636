"""Passages of test sets inside documents, found with Wu-Manber multi-pattern search.

Texts are compared as words: letters A-Z lower-cased, words are runs of
``[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]``. The patterns are all windows of ten
consecutive words of a test item; an item with fewer words is one pattern.
For patterns of one length the search reads a block of two words at the end of
the current position. A shift table tells how far the position may move without
passing an occurrence, for most blocks almost a whole window. Where it may not
move, the block leads to a bucket of windows that end with it, and comparing the
words confirms each occurrence.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.llm.corpus import ROW, numbered, slices

_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class Windows:
    """Shift table and suffix buckets of all windows of ``size`` words of some items."""

    def __init__(self, size: int):
        self.size, self.block = size, min(2, size)
        self.far = size - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = defaultdict(dict)

    def add(self, words: list[bytes], item: str | None) -> None:
        for start in range(len(words) - self.size + 1):
            window = tuple(words[start : start + self.size])
            for end in range(self.block, self.size + 1):
                block = window[end - self.block : end]
                self.shifts[block] = min(self.shifts.get(block, self.far), self.size - end)
            self.buckets[block].setdefault(window, set()).add(item)

    def occurrences(self, words: list[bytes]):
        """``(start, items)`` of each window that occurs in ``words``."""
        size, far, shifts, two = self.size, self.far, self.shifts.get, self.block == 2
        at, n = size - 1, len(words)
        while at < n:
            block = (words[at - 1], words[at]) if two else (words[at],)
            shift = shifts(block, far)
            if shift:
                at += shift
                continue
            start = at - size + 1
            items = self.buckets[block].get(tuple(words[start : at + 1]))
            if items:
                yield start, items
            at += 1


def window_tables(items, window: int) -> list[Windows]:
    """One table per pattern length; ``items`` holds ``(id, text)``."""
    tables: dict[int, Windows] = {}
    for item, text in items:
        words = words_of(text)
        if words:
            size = min(window, len(words))
            tables.setdefault(size, Windows(size)).add(words, item)
    return list(tables.values())


def search(words: list[bytes], tables: list[Windows]) -> tuple[list[tuple[int, int]], set[str]]:
    """Word ranges (end exclusive, joined where they touch) under any occurrence, and the items found."""
    found = [(start, start + t.size, items) for t in tables for start, items in t.occurrences(words)]
    ranges: list[tuple[int, int]] = []
    for start, end, _ in sorted(found, key=lambda f: f[:2]):
        if ranges and start <= ranges[-1][1]:
            ranges[-1] = (ranges[-1][0], max(end, ranges[-1][1]))
        else:
            ranges.append((start, end))
    return ranges, set().union(*(items for _, _, items in found))


def benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    part_bytes: int = 4 << 20,
) -> DataFrame:
    """``(row, id, n_words, ranges, items)`` for every row of ``docs``.

    ``ranges`` are the word ranges that occur in the benchmark, ``items`` the
    ids (as strings, sorted) of the items they come from. Null or empty texts
    have no words and no ranges; an item whose id is null marks words but isn't
    listed. Repeated rows keep their own results. ``docs`` must come straight
    from files.

    Windows are broadcast in parts made from about ``part_bytes`` of benchmark
    text, and the documents are read once for each part: a test set of any size
    is searched whole, within the same memory.
    """
    context = docs.sparkSession.sparkContext
    texts = numbered(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")))
    texts = texts.select(F.col(ROW).alias("row"), "id", "text")
    kind = texts.schema["id"].dataType.simpleString()
    items = benchmark.select(
        F.col(item_id_col).cast("string").alias("id"), F.col(item_text_col).cast("binary").alias("text")
    ).where(F.col("text").isNotNull())
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-total // part_bytes))

    def passages(tables):
        def run(batches):
            import pyarrow as pa

            for whole in batches:
                for batch in slices(whole, "text"):
                    n_words, ranges, items = [], [], []
                    for text in batch.column("text").to_pylist():
                        words = words_of(text or b"")
                        found, named = search(words, tables.value)
                        n_words.append(len(words))
                        ranges.append([{"start": a, "end": b} for a, b in found])
                        items.append(sorted(named - {None}))
                    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("row"), batch.column("id"), pa.array(n_words, pa.int64()),
                         pa.array(ranges, pa.list_(span)), pa.array(items, pa.list_(pa.string()))],
                        names=["row", "id", "n_words", "ranges", "items"],
                    )

        return run

    searched = []
    for part in range(parts):
        of_part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).toLocalIterator()
        tables = context.broadcast(window_tables(((i.id, bytes(i.text)) for i in of_part), window))
        searched.append(
            texts.mapInArrow(
                passages(tables),
                f"row bigint, id {kind}, n_words bigint, ranges array<struct<start: bigint, end: bigint>>, items array<string>",
            )
        )
    if parts == 1:
        return searched[0]
    together = searched[0]
    for other in searched[1:]:
        together = together.union(other)
    return together.groupBy("row").agg(
        F.first("id").alias("id"),
        F.first("n_words").alias("n_words"),
        joined_ranges(F.sort_array(F.flatten(F.collect_list("ranges")))).alias("ranges"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )


def joined_ranges(ranges):
    """Sorted ranges with those that touch or overlap made into one."""
    none = F.array().cast("array<struct<start: bigint, end: bigint>>")

    def extend(done, r):
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], r["end"]).alias("end"))
        return F.when(
            (F.size(done) > 0) & (r["start"] <= last["end"]),
            F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer)),
        ).otherwise(F.concat(done, F.array(r)))

    return F.aggregate(ranges, none, extend)


def words_in(ranges):
    """Number of words in joined ranges."""
    return F.aggregate(ranges, F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["start"])
