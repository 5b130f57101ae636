"""Ids looked up in stored rows: none is missed, and what lies between distant ones is not read."""

from spokeline.operators.id_ranges import rows_near


def near(spark, ids):
    stored = spark.range(0, 1_000_000).withColumnRenamed("id", "order_id")
    return {r.order_id for r in rows_near(stored, spark.createDataFrame([(i,) for i in ids], "order_id bigint")).collect()}


def test_a_few_late_ids_among_recent_ones(spark):
    ids = {3, 400_000, *range(990_000, 1_000_000, 7), 2_000_000}
    found = near(spark, ids)
    assert ids - found == {2_000_000}
    assert len(found) < 40_000


def test_one_id_repeated_ids_and_none(spark):
    assert near(spark, [5, 5]) == {5}
    assert near(spark, [None, 8, 9]) == {8, 9}
    assert near(spark, [None]) == near(spark, []) == set()
