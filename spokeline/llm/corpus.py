"""Reading corpus tables, row numbers, and shared steps of the text operators."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROW = "_corpus_row"
FILE_ROW_BITS = 36  # of a row number; the bits above tell the file


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, lengthened where ``df`` has columns of these names."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in names:
        while name in taken:
            name += "_"
        found.append(name)
    return found


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with a unique row number, so that repeated or missing ids keep their rows apart.

    The number is made of the Parquet file's place among the table's files and
    the row's place in its file. However the files are split into tasks, and
    whenever they are read again, each row keeps its number. ``df`` must come
    straight from Parquet files to have this; rows of other sources are numbered
    by their partition and their place in it.
    """
    # Row metadata writes file:/a where the list of files has file:///a.
    files = [re.sub(r"^([^/:]+):///", r"\1:/", f) for f in sorted(df.inputFiles())]
    if not files:
        return df.withColumn(ROW, F.monotonically_increasing_id())
    import pyarrow as pa

    file, file_place = free_names(df, "_file", "_file_place")
    places = df.sparkSession.createDataFrame(pa.table({file: files, file_place: range(len(files))}))
    placed = df.select("*", F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(ROW))
    placed = placed.join(F.broadcast(places), file, "left")
    place = F.coalesce(file_place, F.raise_error(F.concat(F.lit("not among the files of the table: "), file)).cast("bigint"))
    return placed.select(*df.columns, (F.shiftleft(place, FILE_ROW_BITS) + F.col(ROW)).alias(ROW))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Contents of a vocabulary file; ``folder`` defaults to ``$TOKENIZER_DIR``.

    Vocabulary files are a few megabytes; their contents travel to the
    executors as a broadcast, so executors need no copy of the folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class Remembered(dict):
    """A dict that computes missing values and starts afresh once it holds ``limit`` of them."""

    def __init__(self, compute: Callable, limit: int):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


def mixed(x):
    """A well-spread 64-bit hash of 64-bit numbers."""
    import numpy as np

    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batch, column: str, most_bytes: int = 8 << 20) -> Iterator:
    """Parts of an Arrow record batch whose texts take about ``most_bytes``; one longer text stays whole."""
    import numpy as np
    import pyarrow.compute as pc

    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most_bytes
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def runs(batches, keys: list[str]) -> Iterator:
    """The rows of each run of equal integer ``keys`` as one Arrow table; the rows must come sorted by them.

    Cheaper than a grouped function where most groups have few rows.
    """
    import numpy as np
    import pyarrow as pa

    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        new = np.zeros(batch.num_rows - 1, bool)
        for c in columns:
            new |= c[1:] != c[:-1]
        edges = [0, *(np.flatnonzero(new) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            key = tuple(c[a] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)
