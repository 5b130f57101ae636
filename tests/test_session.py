"""Shuffle partitions and the parts that files are read in follow the size of the largest table, so that tasks stay small."""

from spokeline import session

FIRST = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
MERGED = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
READ = "spark.sql.files.maxPartitionBytes"


def test_larger_tables_get_more_partitions(spark, scratch, monkeypatch):
    spark.range(100_000).write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    try:
        session.fit_shuffles(spark, rows)
        assert spark.conf.get(FIRST, None) is None  # small: the session's own number does
        monkeypatch.setattr(session, "STORED_BYTES_PER_TASK", 10_000)
        session.fit_shuffles(spark, rows)
        many = int(spark.conf.get(FIRST))
        assert many > 30
        session.fit_shuffles(spark, rows.limit(0))
        assert int(spark.conf.get(FIRST)) == many and spark.conf.get(MERGED) == "8m"
    finally:
        for name in (FIRST, MERGED, READ):
            spark.conf.unset(name)


def test_files_of_larger_tables_are_read_in_smaller_parts(spark, scratch, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    spark.range(5 * cores).repartition(5 * cores).write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    try:
        before = rows.rdd.getNumPartitions()
        monkeypatch.setattr(session, "STORED_BYTES_PER_TASK", 100)
        session.fit_shuffles(spark, rows)
        assert spark.read.parquet(f"{scratch}/rows").rdd.getNumPartitions() > before
        spark.conf.unset(FIRST)
        spark.conf.set(READ, "1m")
        session.fit_shuffles(spark, rows)
        assert spark.conf.get(READ) == "1m"  # a session's own size stays
    finally:
        for name in (FIRST, MERGED, READ):
            spark.conf.unset(name)
