"""Packing documents into token sequences of one length.

Documents become token ids once. Only documents longer than a sequence are cut,
into full pieces and a last shorter one. Full pieces are sequences of their own;
all other pieces are placed by the sum-of-squares rule: into the open sequence
(or a new one) for which the sum, over all residual gaps, of the squared number
of sequences with that gap becomes smallest. The rule keeps the gaps spread out,
so that a sequence for nearly every later piece is at hand.

Placement needs only the pieces' lengths. They are dealt at random into groups
of about ``group_size`` pieces, which tasks place independently: the number of
groups grows with the corpus, the memory of a task doesn't. A group leaves a few
sequences part-filled; with 100,000 pieces they are a small fraction.
"""

from __future__ import annotations

import re
import struct
import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.llm.corpus import ROW, Remembered, numbered, slices
from spokeline.operators.stored import store

LETTER_AND_STOP = re.compile(rb"([a-z])([.,])")
LATIN_WORD = re.compile("[a-zÀ-ÖØ-öø-ÿ]+")

_encoders: dict[int, WordIds] = {}


class WordIds:
    """Token ids of words as little-endian 32-bit strings, remembered by each worker.

    The vocabulary drops white space and never joins what it separates, so a
    text's ids are those of its words. It also lower-cases, and starts a new
    token between a letter and a full stop or comma; texts are brought to that
    form first, so that fewer words remain. A word of Latin letters is one unit to
    the vocabulary, and each letter is normalised by itself: the merges are
    applied to it directly, which costs a third of a full encoding.
    """

    def __init__(self, vocabulary: bytes, limit: int = 700_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary.decode())
        normal, units = self.tokenizer.normalizer.normalize_str, self.tokenizer.pre_tokenizer.pre_tokenize_str
        letters = filter(LATIN_WORD.fullmatch, map(chr, range(0x100)))
        self.letters = str.maketrans({c: units(normal(c))[0][0] for c in letters})
        self.merges = self.tokenizer.model
        self.ids = Remembered(self.encode_word, limit)

    def encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        if LATIN_WORD.fullmatch(text):
            ids = [t.id for t in self.merges.tokenize(text.translate(self.letters))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: bytes) -> bytes:
        if b"<|" not in text:  # else it may hold a special token, which counts only as it is written
            text = LETTER_AND_STOP.sub(rb"\1 \2", text.lower())
        return b"".join(map(self.ids.__getitem__, text.split()))


def token_pieces(
    docs: DataFrame, vocabulary: bytes, capacity: int, end_id: int, id_col: str, text_col: str, keep_ids: bool
) -> DataFrame:
    """``(row, id, piece, start, length, ids_crc32[, ids])`` for every piece of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = end_id.to_bytes(4, "little")
    rows = numbered(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")))
    kind = rows.schema["id"].dataType.simpleString()

    def cut(batches):
        import numpy as np
        import pyarrow as pa

        vocabulary = shared.value
        if (key := hash(vocabulary)) not in _encoders:
            _encoders[key] = WordIds(vocabulary)
        for whole in batches:
            for batch in slices(whole, "text", 2 << 20):
                texts = [t or b"" for t in batch.column("text").to_pylist()]
                of, piece, start, length, crc, ids = [], [], [], [], [], []
                for k, tokens in enumerate(map(_encoders[key].encode, texts)):
                    tokens += end
                    for n, at in enumerate(range(0, len(tokens), 4 * capacity)):
                        part = tokens[at : at + 4 * capacity]
                        of.append(k)
                        piece.append(n)
                        start.append(at // 4)
                        length.append(len(part) // 4)
                        crc.append(zlib.crc32(part))
                        ids.append(part)
                columns = [
                    batch.column(ROW).take(pa.array(of)), batch.column("id").take(pa.array(of)),
                    pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                    pa.array(crc, pa.int64()),
                ]
                names = ["row", "id", "piece", "start", "length", "ids_crc32"]
                if keep_ids:
                    ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), "<i4")))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    ids_kind = ", ids array<int>" if keep_ids else ""
    return rows.mapInArrow(
        cut, f"row bigint, id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint{ids_kind}"
    )


def sum_of_squares_places(lengths, capacity: int):
    """``(sequence, offset)`` of each piece, placed in the order given; sequences count from 0.

    Lengths lie between 1 and ``capacity - 1``. A full sequence has no gap and
    no part in the sum. Among equal choices the fullest sequence wins.
    """
    import numpy as np

    with_gap = np.zeros(capacity + 1, dtype=np.int64)  # open sequences by residual gap
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequences, offsets, opened = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for k, n in enumerate(lengths):
        holding = with_gap[n:capacity]
        # How the sum changes when a sequence goes from gap h to h - n, for h from n up.
        change = 2 * (with_gap[: capacity - n] - holding) + 2
        change[0] -= 1
        change[holding == 0] = 4 * len(lengths)
        best = int(change.argmin())
        if change[best] <= 2 * with_gap[capacity - n] + 1:
            gap = n + best
            sequence = by_gap[gap].pop()
            with_gap[gap] -= 1
        else:
            gap, sequence, opened = capacity, opened, opened + 1
        sequences[k], offsets[k] = sequence, capacity - gap
        if gap > n:
            with_gap[gap - n] += 1
            by_gap[gap - n].append(sequence)
    return sequences, offsets


def pack_documents(
    docs: DataFrame,
    vocabulary: bytes,
    capacity: int = 4096,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_size: int = 100_000,
    keep_ids: bool = True,
) -> DataFrame:
    """Place every document's tokens into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``<id_col>, piece`` (from 0), ``start`` (tokens of
    the document before it), ``length``, ``ids_crc32`` (unsigned, of the ids as
    little-endian 32-bit numbers), ``sequence_id``, ``offset`` (place in the
    sequence, without gaps from 0) and, with ``keep_ids``, ``ids``.

    ``end_id`` follows each document. A null or empty text is a document of that
    one token. Rows with null or repeated ids stay apart. ``docs`` must come
    straight from files. An empty table gives no rows.
    """
    pieces = store(
        token_pieces(docs, vocabulary, capacity, end_id, id_col, text_col, keep_ids), "token-pieces"
    ).rows
    partial = pieces.where(F.col("length") < capacity)
    groups = max(1, -(-partial.count() // group_size))
    small = capacity // 16

    def place(group):
        import numpy as np
        import pandas as pd

        # Random order suits the rule; the smallest pieces come last, largest first, and fill what is open.
        last = (group["length"] < small).to_numpy()
        order = np.lexsort((group["order"], np.where(last, -group["length"], 0), last))
        group = group.iloc[order]
        sequence, offset = sum_of_squares_places(group["length"].tolist(), capacity)
        return pd.DataFrame({
            "row": group["row"], "piece": group["piece"], "sequence_id": sequence + group["part"] * 2**32, "offset": offset
        })

    order = F.xxhash64("row", "piece")
    placed = (
        partial.select("row", "piece", "length", order.alias("order"), F.pmod(order, F.lit(groups)).alias("part"))
        .groupBy("part")
        .applyInPandas(place, "row bigint, piece int, sequence_id bigint, offset bigint")
    )
    columns = [F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    columns += ["ids"] if keep_ids else []
    full = pieces.where(F.col("length") == capacity)
    full = full.withColumn("sequence_id", -1 - F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("bigint"))
    return partial.join(placed, ["row", "piece"]).select(columns).union(full.select(columns))
