"""Phrases whose words occur together far more often than apart, such as names and fixed expressions.

Phrases are runs of words within a piece of text (between punctuation or line breaks), counted per language:

1. Rabin-Karp fingerprints: sums over all letters up to each place, as one polynomial, give the hash of
   every word from two of them, and word hashes that of every phrase. Texts are never cut into words.
2. The shuffle adds up how often each fingerprint occurs and keeps a pointer to one document with it.
   A phrase can only be frequent if both phrases of one word less are, so these are counted first; a
   bitmap of fixed size tells which are.
3. A second hash shows fingerprints that different phrases share. Their phrases are counted by their text.
4. Of all others that are frequent, the text is read where the pointer leads.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeline.llm.corpus import ROW, mixed, numbered, slices
from spokeline.llm.key_filter import MATCHED, key_filter, matched
from spokeline.operators.stored import store

BLANKS, BREAKS, END = b" \t", b".,;:!?\n\v\f\r", 0xFF  # no text in UTF-8 holds the last one
BASE = 0x9E3779B97F4A7C15
WORDS_AT_ONCE = 1 << 18
FILTER_BITS = 1 << 27  # 16 MB


@lru_cache(maxsize=4)
def _powers(size: int):
    """The first powers of ``BASE`` and of its inverse, modulo 2^64."""
    import numpy as np

    steps = np.full((2, size), BASE, np.uint64)
    steps[1] = pow(BASE, -1, 1 << 64)
    steps[:, 0] = 1
    return np.cumprod(steps, axis=1, dtype=np.uint64)


class Words(NamedTuple):
    """The words of several texts: where each starts and ends, its piece, its text's number and its two hashes."""

    data: bytes
    start: object
    end: object
    piece: object
    text: object
    hashes: object


def hashed_words(texts: list[bytes | None]) -> Words:
    import numpy as np

    data = bytes([END]).join(t or b"" for t in texts).lower()
    codes = np.frombuffer(data, np.uint8)
    kinds = np.zeros(256, np.uint8)
    kinds[list(BLANKS)], kinds[list(BREAKS)], kinds[END] = 1, 2, 3
    kind = kinds[codes]
    edges = np.flatnonzero(np.diff(kind == 0, prepend=False, append=False))
    start, end = edges[::2], edges[1::2]
    letters = mixed(np.arange(1, 513, dtype=np.uint64)).reshape(2, 256)
    hashes = np.empty((2, len(start)), np.uint64)
    for k in range(0, len(start), WORDS_AT_ONCE):
        here = slice(k, k + WORDS_AT_ONCE)
        first, last = start[k], end[here][-1]
        up, down = _powers(1 << int(last - first).bit_length())
        for n in range(2):
            sums = np.zeros(last - first + 1, np.uint64)
            np.cumsum(letters[n][codes[first:last]] * up[: last - first], out=sums[1:])
            hashes[n, here] = mixed((sums[end[here] - first] - sums[start[here] - first]) * down[start[here] - first])
    return Words(
        data, start, end, np.searchsorted(np.flatnonzero(kind > 1), start), np.searchsorted(np.flatnonzero(kind == 3), start), hashes
    )


def phrase_hashes(words: Words, size: int, salts):
    """Both hashes of the phrases of ``size`` words from every word on, and whether each lies in one piece."""
    import numpy as np

    count = max(0, len(words.start) - max(size, 1) + 1)
    total = np.full((2, count), size, np.uint64)
    for k in range(size):
        total = total * np.uint64(BASE) + words.hashes[:, k : k + count]
    whole = words.piece[:count] == words.piece[max(size, 1) - 1 :]
    return mixed(total ^ salts[words.text[:count]]), whole


def language_salts(batch):
    import numpy as np
    import xxhash

    return np.array([xxhash.xxh3_64_intdigest(lang) for lang in batch.column("lang").to_pylist()], np.uint64)


def in_filter(bitmap, prints):
    import numpy as np

    place = prints & np.uint64(len(bitmap) * 8 - 1)
    return bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0


def _bitmap(prints: DataFrame, bits: int):
    """The fingerprints' last bits as a broadcast bitmap; no more than ``bits`` reach the driver."""
    import numpy as np

    place = F.pmod("print", F.lit(bits)) + 1
    pages = prints.groupBy(F.bitmap_bucket_number(place).alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("marks")
    )
    bitmap = np.zeros(max(bits, 1 << 15) // 8, np.uint8)
    for page, marks in pages.toLocalIterator():
        bitmap[(page - 1) * 4096 : page * 4096] = np.frombuffer(marks, np.uint8)
    return prints.sparkSession.sparkContext.broadcast(bitmap[: bits // 8])


def _counted(texts: DataFrame, size: int, parts, mask: int) -> DataFrame:
    """``(print, n, row, mark)``: fingerprints of phrases whose parts are in the filter ``parts``, summed up per batch.

    A fingerprint with different second hashes has a row for the least and one for the greatest.
    """

    def run(batches):
        import numpy as np
        import pyarrow as pa

        for whole in batches:
            for batch in slices(whole, "text"):
                words, salts = hashed_words(batch.column("text").to_pylist()), language_salts(batch)
                (prints, marks), keep = phrase_hashes(words, size, salts)
                if parts is not None:
                    (shorter, _), _ = phrase_hashes(words, size - 1, salts)
                    known = in_filter(parts.value, shorter & np.uint64(mask))
                    keep &= known[: len(keep)] & known[1 : len(keep) + 1]
                prints, marks, text = prints[keep] & np.uint64(mask), marks[keep].view(np.int64), words.text[: len(keep)][keep]
                if not len(prints):
                    continue
                order = np.argsort(prints)
                prints, marks = prints[order], marks[order]
                first = np.flatnonzero(np.append(True, prints[1:] != prints[:-1]))
                rows = batch.column("row").to_numpy()[text[order[first]]]
                n = np.diff(np.append(first, len(prints)))
                least, greatest = np.minimum.reduceat(marks, first), np.maximum.reduceat(marks, first)
                found = prints[first].view(np.int64)
                shared = least != greatest
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (found, n, rows, least)], names=["print", "n", "row", "mark"])
                if shared.any():
                    more = (found[shared], np.zeros(shared.sum(), np.int64), rows[shared], greatest[shared])
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in more], names=["print", "n", "row", "mark"])

    return texts.mapInArrow(run, "print bigint, n bigint, row bigint, mark bigint")


def _spelled(texts: DataFrame, longest: int, wanted, mask: int) -> DataFrame:
    """``(print, mark, lang, phrase, size, n)`` of the phrases in the filter ``wanted``, summed up per batch."""

    def run(batches):
        import numpy as np
        import pyarrow as pa

        for whole in batches:
            for batch in slices(whole, "text"):
                words, salts = hashed_words(batch.column("text").to_pylist()), language_salts(batch)
                languages = batch.column("lang").to_pylist()
                for size in range(longest + 1):
                    (prints, marks), keep = phrase_hashes(words, size, salts)
                    prints = prints & np.uint64(mask)
                    at = np.flatnonzero(keep & in_filter(wanted.value, prints))
                    _, first, n = np.unique(marks[at], return_index=True, return_counts=True)
                    at = at[first]
                    ends = words.end[at + size - 1] if size else words.start[at]
                    phrases = [b" ".join(words.data[a:b].split()) for a, b in zip(words.start[at].tolist(), ends.tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(prints[at].view(np.int64)), pa.array(marks[at].view(np.int64)),
                         pa.array([languages[k] for k in words.text[at].tolist()], pa.string()),
                         pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(np.full(len(at), size, np.int32)), pa.array(n)],
                        names=["print", "mark", "lang", "phrase", "size", "n"],
                    )

    return texts.mapInArrow(run, "print bigint, mark bigint, lang string, phrase string, size int, n bigint")


def frequent_phrases(
    docs: DataFrame, longest: int = 4, least: int = 30, lang_col: str = "lang", text_col: str = "text", print_bits: int = 64
) -> DataFrame:
    """``(lang, phrase, size, n)``: phrases of up to ``longest`` words that occur ``least`` times or more.

    A-Z are lower-cased, words are joined by one space, overlapping occurrences count. The phrase of
    no words stands for its language: it occurs with every word. A null language is ``und``, a null text
    is empty; repeated rows count as often as they occur. An empty table gives no rows. ``docs``
    must come straight from files. Fingerprints have ``print_bits`` bits.
    """
    texts = numbered(docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text")))
    texts = texts.select(F.col(ROW).alias("row"), "lang", "text")
    mask = (1 << print_bits) - 1
    bits = min(FILTER_BITS, 1 << print_bits)
    frequent, parts = None, None
    for size in range(longest + 1):
        # Each batch of texts has a fingerprint once or twice, so a frequent one needs no sums before the shuffle.
        counted = _counted(texts, size, parts, mask).repartition("print").groupBy("print")
        found = counted.agg(F.sum("n").alias("n"), F.min("row").alias("row"), F.min("mark").alias("low"), F.max("mark").alias("high"))
        found = store(found.where(F.col("n") >= least).withColumn("size", F.lit(size)), "fingerprints").rows
        frequent = found if frequent is None else frequent.union(found)
        if size:
            parts = _bitmap(found.select("print"), bits)

    alone = frequent.where("low = high")
    pointed = matched(texts, F.col("row"), key_filter(alone.select("row"))).where(MATCHED).drop(MATCHED)
    spelled = _spelled(pointed, longest, _bitmap(alone.select("print"), bits), mask).groupBy("print", "size", "mark")
    phrase = spelled.agg(F.min("lang").alias("lang"), F.min("phrase").alias("phrase"))
    phrases = phrase.join(alone.select("print", "size", F.col("low").alias("mark"), "n"), ["print", "size", "mark"]).select("lang", "phrase", "size", "n")
    shared = frequent.where("low <> high").select("print", "size")
    if not shared.isEmpty():
        again = _spelled(texts, longest, _bitmap(shared, bits), mask).join(shared, ["print", "size"], "left_semi")
        sums = again.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
        phrases = phrases.union(sums.where(F.col("n") >= least))
    return store(phrases, "frequent-phrases").rows


def _exact(c: Column | str) -> Column:
    return F.col(c).cast("decimal(20,0)") if isinstance(c, str) else c.cast("decimal(20,0)")


def collocations(phrases: DataFrame, top: int = 2000, covered_percent: int = 80) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of each language in :func:`frequent_phrases`.

    A phrase is cut in two where the cut speaks most against it: ``score`` is 2,000,000 times its count ``a``
    over the counts ``l`` and ``r`` of both parts, rounded down. Phrases that mostly occur within a
    longer one, in ``covered_percent`` of their occurrences or more, are left out. ``n`` counts the language's words.
    """
    counts = phrases.where("size > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("of_part"))
    several = phrases.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    def part(first: Column, size: Column) -> Column:
        return F.array_join(F.slice("words", first, size), " ")

    cuts = several.select("lang", "phrase", "size", "a", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.col("size")).alias("right"))
    cuts = cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"])
    cuts = cuts.withColumn("times", F.lit(2_000_000).cast("decimal(7,0)") * _exact("a")).withColumn("of", _exact("l") + _exact("r"))
    cuts = cuts.withColumn("score", F.expr("times div of"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst"))

    sizes = F.sequence(F.lit(2), F.col("size") - 1)
    inner = F.flatten(F.transform(sizes, lambda s: F.transform(F.sequence(F.lit(1), F.col("size") - s + 1), lambda k: part(k, s))))
    longer = several.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    covered = _exact("within") * 100 >= _exact("a") * covered_percent
    left = scored.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))

    best_first = Window.partitionBy("lang").orderBy(F.desc("worst.score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    totals = phrases.where("size = 0").select("lang", "n")
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "worst.l", "worst.r", "n", "worst.score"
    )
