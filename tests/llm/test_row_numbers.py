"""Row numbers, by which later jobs find the rows of earlier ones. All texts are made up."""

from pyspark.sql import functions as F

from spokeline.llm.corpus import ROW, numbered
from spokeline.llm.key_filter import MATCHED, key_filter, matched, without_rows

SPLITS = "spark.sql.leafNodeDefaultParallelism"


def test_numbers_do_not_depend_on_the_number_of_cores(spark, scratch):
    path = f"{scratch}/some texts, 100%.parquet"
    rows = spark.range(60_000, numPartitions=3).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    rows.write.option("parquet.block.size", 65_536).parquet(path)
    found, kept = [], []
    try:
        for cores in (2, 13):
            spark.conf.set(SPLITS, cores)
            docs = spark.read.parquet(path)
            found.append({r.doc_id: r[ROW] for r in numbered(docs.select("doc_id")).collect()})
            if cores == 2:
                chosen = spark.createDataFrame([(n,) for i, n in found[0].items() if i % 100 == 0], "row bigint")
            kept.append({r.doc_id for r in without_rows(docs, chosen).select("doc_id").collect()})
    finally:
        spark.conf.unset(SPLITS)
    assert found[0] == found[1] and len(set(found[0].values())) == 60_000
    assert kept == [{i for i in range(60_000) if i % 100}] * 2


def test_filter_passes_few_rows_beside_the_chosen_ones(spark, scratch):
    """Rows at one place of different files have different keys; columns may have the names that the filter uses."""
    rows = spark.range(4_000).select(
        F.col("id").alias("doc_id"), F.lit("a").alias("_file"), F.lit("b").alias("_key_page"), F.lit("c").alias("_key_marks")
    )
    rows.repartition(40).write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    chosen = numbered(docs).where("doc_id % 50 = 0").select(ROW)
    assert matched(numbered(docs), F.col(ROW), key_filter(chosen)).where(MATCHED).count() <= 82
    left = without_rows(docs, chosen)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i in range(4_000) if i % 50}
