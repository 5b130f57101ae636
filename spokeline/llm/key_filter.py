"""A filter of fixed size for long rows whose 64-bit key may be in a large set.

Joining texts with a set of keys would shuffle every text once the set is too
large to broadcast. The keys' bits in a bitmap of ``bits`` positions always fit:
rows without a match are dropped or passed by where they are read. A match may
be false and must then be settled by the caller; a missing match never is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.llm.corpus import ROW, free_names, numbered

FILTER_BITS = 1 << 27  # 16 MB when all of it is in use
MATCHED = "_key_matched"


def _place(key: Column, bits: int) -> Column:
    """The key's position in the bitmap. Keys such as row numbers differ in few bits, so they are hashed."""
    return F.when(key.isNotNull(), F.pmod(F.xxhash64(key.cast("bigint")), F.lit(bits)) + 1)


def key_filter(keys: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """The only column of ``keys`` as set bits, in at most ``bits / 32768`` pages of 4 KB."""
    place = _place(F.col(keys.columns[0]), bits)
    keys = keys.where(F.col(keys.columns[0]).isNotNull())
    return keys.groupBy(F.bitmap_bucket_number(place).alias("_key_page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_key_marks")
    )


def matched(rows: DataFrame, key: Column, pages: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """``rows`` with ``MATCHED``: whether the bit of ``key`` is set; a null key has no match."""
    place = _place(key, bits)
    page, marks = free_names(rows, "_key_page", "_key_marks")
    position = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring(marks, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("bigint")
    is_set = F.getbit(byte, (position % 8).cast("int")) == 1
    return (
        rows.withColumn(page, F.bitmap_bucket_number(place))
        .join(F.broadcast(pages.toDF(page, marks)), page, "left")
        .withColumn(MATCHED, F.coalesce(is_set, F.lit(False)))
        .drop(page, marks)
    )


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the rows whose numbers are in the only column of ``dropped``; few kept texts are shuffled."""
    dropped = dropped.select(F.col(dropped.columns[0]).alias(ROW))
    marked = matched(numbered(docs), F.col(ROW), key_filter(dropped))
    stay = marked.where(~F.col(MATCHED)).select(docs.columns)
    return stay.union(marked.where(MATCHED).join(dropped, ROW, "left_anti").select(docs.columns))
