"""Documents with equal texts, found by progressive refinement.

Texts are equal when they are identical after every run of white space
(``[\\x20\\x09-\\x0D]+``) becomes one space. Rows are narrowed down step by step:

1. by length: most lengths of long texts occur once;
2. by a hash of the first characters, among rows that share a length;
3. by the SHA-256 of the full text, among rows that share both.

Each step compares keys of a few bytes; texts never leave the task that reads
them. Which rows the next step must read is told by a bitmap of the surviving
keys, whose size is fixed by ``filter_bits``: a false match there costs one
needless hash and changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.llm.corpus import ROW, numbered
from spokeline.llm.key_filter import FILTER_BITS, MATCHED, key_filter, matched
from spokeline.operators.stored import store


def normalised(text: str) -> Column:
    """The text with white space runs as single spaces; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    prefix_chars: int = 256,
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """One row per row of ``docs``: ``row, id, keep_id, group_size, kept``.

    ``keep_id`` is the smallest id among equal texts, ``kept`` marks the one row
    that stays, ``row`` is the row's number from :func:`~spokeline.llm.corpus.numbered`.
    Null texts are empty texts. Of rows that repeat the smallest
    id with the same text, one stays; null ids come after all others. ``docs``
    must come straight from files. An empty table gives no rows.
    """
    texts = numbered(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("raw"))).select(
        F.col(ROW).alias("row"), "id", normalised("raw").alias("text")
    )

    def repeated(keys: DataFrame) -> DataFrame:
        return keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")

    by_length = texts.withColumn("key", F.octet_length("text").cast("bigint"))
    lengths = key_filter(repeated(by_length.select("key")), filter_bits)
    by_prefix = matched(by_length, F.col("key"), lengths, filter_bits).withColumn(
        "key", F.when(F.col(MATCHED), F.xxhash64("key", F.substring("text", 1, prefix_chars)))
    )
    prefixes = key_filter(repeated(by_prefix.where(MATCHED).select("key")), filter_bits)
    hashed = store(
        matched(by_prefix.drop(MATCHED), F.col("key"), prefixes, filter_bits).select(
            "row", "id", F.when(F.col(MATCHED), F.unhex(F.sha2("text", 256))).alias("digest")
        ),
        "text-digests",
    ).rows

    # One row stays of each text: that with the smallest id (missing ids last), then the first row.
    first = F.struct(F.col("id").isNull().alias("no_id"), "id", "row")
    groups = (
        hashed.where(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("group_size"))
    )
    # Read from a table, the groups don't tie the join to their own partitioning, so a large one can be split.
    groups = store(groups, "text-groups").rows
    shared = hashed.where(F.col("digest").isNotNull()).join(groups, "digest")
    alone = hashed.where(F.col("digest").isNull())
    return shared.select(
        "row", "id", F.col("first.id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept")
    ).union(alone.select("row", "id", "id", F.lit(1).cast("bigint"), F.lit(True)))
