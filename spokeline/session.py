"""Session settings the jobs are written for, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC days, adaptive execution (runtime broadcast of
# small join sides, skew splitting, partition coalescing), no web UI, and the state
# of streams on disk, of which each micro-batch saves only its changes.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


STORED_BYTES_PER_TASK = 4 << 20  # compressed lines take some hundred times that in sorts and hash tables
SHUFFLED_BYTES_PER_TASK = "8m"  # in place of the following, unless the session has another value
DEFAULT_MERGED_SIZE = "67108864b"
READ_BYTES_PER_TASK = "8m"  # likewise; stored baskets take some forty times that once their pairs are counted
DEFAULT_READ_SIZE = "134217728b"
MOST_PARTITIONS = 5000


def build_session(master: str | None = None, app_name: str = "spokeline", **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**JOB_SETTINGS, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def fit_shuffles(spark: SparkSession, table: DataFrame) -> None:
    """Let shuffles of ``table``, the largest one of a job, have more partitions the larger it is.

    A fixed number of partitions makes tasks, and the memory they take, grow with the input. These are
    the partitions that adaptive execution starts from; it merges small ones. Files are read in smaller
    parts too, since rows are often summed up, or made into more rows, where they are read. The session's
    settings only change where they would make larger tasks.
    """
    stored = int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    needed = min(-(-stored // STORED_BYTES_PER_TASK), MOST_PARTITIONS)
    first = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if needed > int(spark.conf.get(first, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(first, needed)
        merged = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
        if spark.conf.get(merged) == DEFAULT_MERGED_SIZE:
            spark.conf.set(merged, SHUFFLED_BYTES_PER_TASK)
        read = "spark.sql.files.maxPartitionBytes"
        if spark.conf.get(read) == DEFAULT_READ_SIZE:
            spark.conf.set(read, READ_BYTES_PER_TASK)


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    A session with no such setting gets a fresh folder of its own only when it
    runs in local mode; on a cluster the setting is required, since a folder on
    one machine cannot survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        configured = tempfile.mkdtemp(prefix="spokeline-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured
