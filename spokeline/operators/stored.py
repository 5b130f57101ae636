"""Intermediate tables written to the cluster's shared folder.

A job that reads an intermediate result more than once, or that iterates,
writes it once here: the files survive the loss of any executor and end the
lineage, so nothing before them is computed again.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from spokeline.session import checkpoint_dir


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark reads; other failures are errors."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at)


class StoredTable(NamedTuple):
    rows: DataFrame
    path: str

    def discard(self) -> None:
        """Remove the files this run wrote; nothing may read ``rows`` afterwards."""
        spark = self.rows.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def store(df: DataFrame, label: str) -> StoredTable:
    """Write ``df`` as Parquet to a new folder under the shared checkpoint folder and reread it."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return StoredTable(spark.read.schema(df.schema).parquet(path), path)
