"""Personal data of people who have not bought for long is removed; what was sold stays."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.model import Tables, month_starts
from spokeline.operators.stored import path_exists, store
from spokeline.plans.monthly import monthly_activity_summaries
from spokeline.plans.people import customer_duplicate_clusters
from spokeline.sources.files import conform

PERSONAL = ["first_name", "last_name", "phone", "email", "street", "city", "state", "zip_code"]


def retired_customers(t: Tables, cutoff: _dt.date) -> DataFrame:
    """``customers`` with ``last_activity`` and ``retired``; retired records have no personal data.

    A person is active when any of their records is created and when any of them orders, and retires with
    all records together.
    """
    last_orders = t.store_orders.groupBy("customer_id").agg(F.max("order_date").alias("last_order"))
    records = customer_duplicate_clusters(t).join(t.customers.select("customer_id", "created_at"), "customer_id")
    records = store(
        records.join(last_orders, "customer_id", "left").select(
            "customer_id", "cluster_id", F.greatest(F.to_date("created_at"), "last_order").alias("active")
        ),
        "customer-activity",
    ).rows
    persons = records.groupBy("cluster_id").agg(F.max("active").alias("last_activity"))
    activity = records.join(persons, "cluster_id").select("customer_id", "last_activity")
    retired = F.coalesce(F.col("last_activity") < F.lit(cutoff), F.lit(False))
    customers = t.customers.join(activity, "customer_id").withColumn("retired", retired)
    return customers.withColumns({c: F.when(~F.col("retired"), F.col(c)) for c in PERSONAL})


def _publish(table: DataFrame, path: str) -> None:
    """Write a new table that appears at ``path`` only once it is complete."""
    spark = table.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(path)
    Path = spark._jvm.org.apache.hadoop.fs.Path
    target = Path(path)
    staging = Path(target.getParent(), f".{target.getName()}.{uuid.uuid4().hex}")
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    try:
        table.write.parquet(staging.toString())
        if not files.rename(staging, target):
            raise OSError(f"{staging} can't be moved to {path}")
    finally:
        files.delete(staging, True)  # made above; gone already unless the write or the move failed


def retire_inactive_customers(
    spark: SparkSession, t: Tables, cutoff: _dt.date, first: str, last: str, table: str, summaries: str
) -> DataFrame:
    """Write the customers without the personal data of people inactive since ``cutoff``, and the summaries anew.

    ``table`` is the path of the new customers table. The monthly summaries in ``summaries`` are replaced one
    by one, each when complete. Returns all customers with ``last_activity`` and ``retired``.
    """
    month_starts(first, last)  # a wrong range is an error before anything is written
    customers = store(retired_customers(t, cutoff), "retired-customers").rows
    _publish(conform(customers, "customers"), table)
    monthly_activity_summaries(spark, t.replace(customers=spark.read.parquet(table)), first, last, summaries)
    return customers
