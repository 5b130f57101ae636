"""Groups of near-copies: documents linked by the overlap of their word shingles.

Two documents are linked when the Jaccard similarity of their sets of shingles
(runs of ``shingle`` words, A-Z lower-cased) reaches ``similarity``; groups are
the connected components of the links.

1. Each document gets a SuperMinHash signature. Every shingle visits the
   registers in an order of its own; a register keeps the smallest (rank,
   fraction) that reached it. Ranks of one shingle differ between registers,
   which lowers the variance, and once every register holds a rank below the
   next one, no later visit can change it and the work stops.
2. Documents with the same shingle set are one from here on.
3. Signatures are cut into bands; documents that agree in a band share a bucket.
4. In each bucket, every document is compared with a centre, never with all others.
   The centre is the document that shares most buckets with others: in a large
   group of edited copies that is the text they were made from, and most copies
   find their group at once. Signatures sort out pairs far below the threshold;
   all remaining links are confirmed on the full sets.
5. Buckets whose documents are all in one group are done. In the others, documents
   of different groups are compared with each other in blocks of bounded size: a
   task counts the shingles that two blocks share, as bits, and returns only the
   pairs that reach the threshold. So every pair that shares a bucket is either
   compared or already in one group, and no list of all pairs ever exists.

With 30 bands of 5 registers a pair at similarity 0.8 shares no bucket with a
probability of 7 in a million, and one at 0.9 practically never. Signatures of small
sets are less even, so these don't rely on them: of two sets that reach the threshold,
each has one of the shared shingles among its first ones, in the order of their hashes.
Small sets get a bucket for each of these few shingles, which misses no pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.llm.corpus import ROW, mixed, numbered, runs, slices
from spokeline.llm.key_filter import MATCHED, key_filter, matched
from spokeline.operators.components import connected_components
from spokeline.operators.stored import store

REGISTERS = 151  # a prime, so that any step visits all registers
RANK_AT = 54  # a register holds the rank above this bit and the fraction below
BANDS, BAND_ROWS = 30, 5
SMALL = 20  # sets of up to this many shingles have exact buckets
BLOCK = 400  # documents of a bucket that a task compares with as many others
SURE = 0.16  # an estimate this far below the threshold is about five standard errors away


def distinct_sorted(values):
    """``np.unique`` by sorting, which is faster for the short arrays of single documents."""
    import numpy as np

    values = np.sort(values)
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def shingle_set(text: bytes, shingle: int):
    """Sorted distinct 64-bit hashes of the text's shingles; fewer words make one shingle, no words none."""
    import numpy as np
    import xxhash

    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(shingle, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):  # a polynomial of the word hashes, so that their order counts
        total *= np.uint64(0x9E3779B97F4A7C15)
        total += hashes[k : len(words) - size + 1 + k]
    return distinct_sorted(mixed(total))


def signatures(elements, of, n_docs: int):
    """SuperMinHash signatures of ``n_docs`` sets; ``of`` tells the set of each element."""
    import numpy as np

    one = np.uint64(1)
    result = np.full((n_docs, REGISTERS), np.iinfo(np.uint64).max, np.uint64)
    flat = result.reshape(-1)
    first = (mixed(elements ^ np.uint64(0x9E3779B97F4A7C15)) % np.uint64(REGISTERS)).astype(np.int64)
    step = (one + mixed(elements ^ np.uint64(0xD1B54A32D192ED03)) % np.uint64(REGISTERS - 1)).astype(np.int64)
    for rank in range(REGISTERS):
        fraction = mixed(elements + np.uint64(rank * 0x2545F4914F6CDD1D % 2**64)) >> np.uint64(64 - RANK_AT)
        np.minimum.at(flat, of * REGISTERS + (first + rank * step) % REGISTERS, fraction | np.uint64(rank << RANK_AT))
        open_sets = result.max(axis=1) >= np.uint64((rank + 1) << RANK_AT)
        going = open_sets[of]
        if not going.any():
            break
        elements, of, first, step = elements[going], of[going], first[going], step[going]
    return result


def buckets_of(elements, bands, percent: int):
    """Bucket keys of a set: those of its first shingles if it is small, its ``bands`` if not.

    Sets a little larger have both, as they may be linked to sets of either kind.
    """
    import numpy as np

    size = len(elements)
    if 100 * SMALL < percent * size:
        return bands
    first = mixed(elements[: size + percent * size // -100 + 1] + np.uint64(0x632BE59BD9B4E019))
    return first if size <= SMALL else np.concatenate([bands, first])


def document_signatures(texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``(row, id, n_shingles, set_key, bands, marks)``; all but the first three are null for an empty set.

    ``bands`` are the set's buckets. ``marks`` holds one byte of each register, for estimates.
    """
    kind = texts.schema["id"].dataType.simpleString()

    def run(batches):
        import numpy as np
        import pyarrow as pa
        import xxhash

        for whole in batches:
            for batch in slices(whole, "text", 2 << 20):
                sets = [shingle_set(t or b"", shingle) for t in batch.column("text").to_pylist()]
                sizes = np.array([len(s) for s in sets])
                found = signatures(np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), len(sets))
                bands = np.zeros((len(sets), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for k in range(BAND_ROWS):
                    bands = mixed(bands + found[:, k : BANDS * BAND_ROWS : BAND_ROWS])
                marks = mixed(found).astype(np.uint8)
                filled = sizes > 0
                keys = [buckets_of(s, b, percent).view(np.int64).tolist() if len(s) else None for s, b in zip(sets, bands)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), batch.column("id"), pa.array(sizes, pa.int64()),
                     pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
                     pa.array(keys, pa.list_(pa.int64())),
                     pa.array([m.tobytes() if f else None for m, f in zip(marks, filled)], pa.binary())],
                    names=["row", "id", "n_shingles", "set_key", "bands", "marks"],
                )

    return texts.mapInArrow(
        run, f"row bigint, id {kind}, n_shingles bigint, set_key binary, bands array<bigint>, marks binary"
    )


def _likely(pairs: DataFrame, marks: DataFrame, similarity: float) -> DataFrame:
    """Pairs whose signatures don't rule out that they reach the threshold."""
    least = int((similarity - SURE) * REGISTERS)

    def run(batches):
        import numpy as np
        import pyarrow as pa

        for b in batches:
            left, right = (
                np.frombuffer(b"".join(b.column(c).to_pylist()), np.uint8).reshape(-1, REGISTERS) for c in ("marks", "other")
            )
            yield b.select(["row", "centre"]).filter(pa.array((left == right).sum(axis=1) >= least))

    return (
        pairs.join(marks, "row")
        .join(marks.select(F.col("row").alias("centre"), F.col("marks").alias("other")), "centre")
        .mapInArrow(run, "row bigint, centre bigint")
    )


def _linked(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets reach the threshold."""

    def run(batches):
        import pyarrow as pa
        from numpy import intersect1d

        last, centre = None, None
        for whole in batches:
            for b in slices(whole, "text"):
                keep = []
                rows = zip(b.column("centre").to_pylist(), b.column("text").to_pylist(), b.column("centre_text"))
                for key, text, centre_text in rows:
                    if key != last:
                        last, centre = key, shingle_set(centre_text.as_py(), shingle)
                    own = shingle_set(text, shingle)
                    both = len(intersect1d(own, centre, assume_unique=True))
                    keep.append(100 * both >= percent * (len(own) + len(centre) - both))
                yield b.select(["row", "centre"]).filter(pa.array(keep, pa.bool_()))

    def only(column: str) -> DataFrame:
        """Texts that the pairs may need, so that the others aren't shuffled."""
        return matched(texts, F.col("row"), key_filter(pairs.select(column))).where(MATCHED).select("row", "text")

    centres = only("centre").select(F.col("row").alias("centre"), F.col("text").alias("centre_text"))
    return pairs.join(only("row"), "row").join(centres, "centre").mapInArrow(run, "row bigint, centre bigint")


def _centre_pairs(members: DataFrame) -> DataFrame:
    """Each row of a bucket with the bucket's centre, the row with the most company."""
    most = members.groupBy("bucket").agg(F.max(F.struct("company", "row")).alias("most"))
    centres = store(most.select("bucket", F.col("most.row").alias("centre")), "centres").rows
    pairs = members.join(centres, "bucket").where(F.col("row") != F.col("centre"))
    return pairs.select(F.greatest("row", "centre").alias("row"), F.least("row", "centre").alias("centre")).distinct()


def shared_counts(sets: list):
    """How many elements each two of the sorted ``sets`` share."""
    import numpy as np

    values, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    of = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    column = np.cumsum(times > 1) - 1  # elements of one set only don't matter
    inner = times[place] > 1
    of, place = of[inner], column[place[inner]]
    shared = np.zeros((len(sets), len(sets)), np.int64)
    width = 1 << 16
    for first in range(0, int((times > 1).sum()), width):
        here = (place >= first) & (place < first + width)
        present = np.zeros((len(sets), width), bool)
        present[of[here], place[here] - first] = True
        bits = np.packbits(present[:, : max(64, -(-int(place[here].max() - first + 1) // 64) * 64)], axis=1).view(np.uint64)
        for k in range(len(sets)):
            shared[k] += np.bitwise_count(bits & bits[k]).sum(axis=1, dtype=np.int64)
    return shared


def _block_pairs(members: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Pairs of a bucket in different groups that reach the threshold, but for errors of 32-bit hashes."""

    def sets(batches):
        import numpy as np
        import pyarrow as pa

        for whole in batches:
            for b in slices(whole, "text", 2 << 20):
                found = [distinct_sorted(shingle_set(t, shingle).astype(np.uint32)).tobytes() for t in b.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([b.column("row"), pa.array(found, pa.binary())], names=["row", "shingles"])

    def compare(batches):
        import numpy as np
        import pyarrow as pa

        for block in runs(batches, ["bucket", "low", "high"]):
            found = [np.frombuffer(s, np.uint32) for s in block.column("shingles").to_pylist()]
            sizes = np.array([len(s) for s in found])
            both = shared_counts(found)
            near = 100 * both >= (percent - 1) * (sizes[:, None] + sizes - both)
            group, side, row = (block.column(c).to_numpy() for c in ("component", "block", "row"))
            near &= (group[:, None] != group) & (row[:, None] > row)
            if block.column("low")[0] != block.column("high")[0]:
                near &= side[:, None] != side
            a, b = np.nonzero(near)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(row[a]), pa.array(row[b])], names=["row", "centre"])

    wanted = matched(texts, F.col("row"), key_filter(members.select("row"))).where(MATCHED).select("row", "text")
    shingles = store(wanted.mapInArrow(sets, "row bigint, shingles binary"), "shingles").rows
    sizes = members.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    sizes = store(sizes, "bucket-sizes").rows
    dealt = members.join(sizes, "bucket").withColumn("block", F.pmod(F.xxhash64("row"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "bucket", "row", "component", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    blocks = dealt.join(shingles, "row").repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
    return blocks.mapInArrow(compare, "row bigint, centre bigint").distinct()


def near_copies(
    docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: ``row, id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id of the document's group, itself
    included, and ``kept`` marks the one row that stays of each group: that with
    the smallest id. Links need a similarity of ``percent`` / 100 or more. Null
    texts and texts without words have no shingles and are linked with nothing.
    Repeated rows are copies of each other; null ids come last. ``docs`` must
    come straight from files. An empty table gives no rows.
    """
    texts = numbered(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")))
    texts = texts.select(F.col(ROW).alias("row"), "id", "text")
    signed = store(document_signatures(texts, shingle, percent), "signatures").rows
    filled = signed.where(F.col("set_key").isNotNull())
    sets = store(filled.groupBy("set_key").agg(F.min("row").alias("first_row")), "shingle-sets").rows
    distinct = filled.join(sets.select(F.col("first_row").alias("row")), "row", "left_semi")
    marks = store(distinct.select("row", "marks"), "signature-marks").rows

    # Sums over buckets and groups are stored before rows are joined to them: read from a table, they
    # don't tie the join to their own partitioning, so a large bucket can be split.
    buckets = distinct.select("row", F.explode("bands").alias("bucket"))
    shared = store(buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "bucket-sizes").rows
    crowded = store(buckets.join(shared, "bucket"), "shared-buckets").rows
    company = store(crowded.groupBy("row").agg(F.sum("n").alias("company")), "company").rows
    members = crowded.join(company, "row").select("bucket", "row", "company")
    likely = store(_likely(_centre_pairs(members), marks, percent / 100), "likely-pairs").rows
    groups = connected_components(_linked(likely, texts, shingle, percent))

    placed = crowded.join(groups.select(F.col("node").alias("row"), "component"), "row", "left").select(
        "bucket", "row", F.coalesce("component", "row").alias("component")
    )
    several = placed.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a <> b")
    several = store(several.select("bucket"), "open-buckets").rows
    undecided = store(placed.join(several, "bucket", "left_semi"), "undecided").rows
    likely = store(_block_pairs(undecided, texts, shingle, percent), "likely-pairs").rows
    groups = connected_components(_linked(likely, texts, shingle, percent).union(groups))

    grouped = sets.join(groups, F.col("first_row") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "first_row").alias("component")
    )
    placed = filled.join(grouped, "set_key").select("row", "id", "n_shingles", "component")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first")
    firsts = store(placed.groupBy("component").agg(first), "first-rows").rows
    named = placed.join(firsts, "component").select(
        "row", "id", "n_shingles", F.col("first.id").alias("component_id"), (F.col("row") == F.col("first.row")).alias("kept")
    )
    alone = signed.where(F.col("set_key").isNull())
    return named.union(alone.select("row", "id", "n_shingles", "id", F.lit(True)))
