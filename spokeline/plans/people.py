"""Customer records that belong to one person, and the customer report per person.

Records are linked through shared contact data: an email (trimmed, case
ignored), a phone (digits only) or a normalised name and address. Persons are
the connected components of these links. Each record is linked to the smallest
id that carries the same key, so a key shared by very many records gives one link
a record, never a set of pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.functions.columns import gross_value, int_sum, money_sum
from spokeline.model import Period, Tables
from spokeline.operators.components import connected_components
from spokeline.operators.lines import period_lines, with_brand
from spokeline.operators.stored import store
from spokeline.sources.files import conform

_SEP = "\u0001"


def unicode_normalised(c: Column) -> Column:
    """Trimmed, inner white space collapsed to one space, lower-cased; Unicode white space."""
    trimmed = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"(?U)\s+", " "))


def contact_keys(customers: DataFrame) -> DataFrame:
    """``(customer_id, key)``: one row per contact key a record carries (at most three)."""
    email = F.when(
        F.col("email").isNotNull(), F.concat(F.lit("e" + _SEP), F.lower(F.regexp_replace("email", r"(?U)^\s+|\s+$", "")))
    )
    phone = F.when(F.col("phone").isNotNull(), F.concat(F.lit("p" + _SEP), F.regexp_replace("phone", r"[^0-9]", "")))
    parts = ["first_name", "last_name", "street", "zip_code"]
    all_present = F.lit(True)
    for p in parts:
        all_present = all_present & F.col(p).isNotNull()
    name_address = F.when(
        all_present, F.concat_ws(_SEP, F.lit("n"), *[unicode_normalised(F.col(p)) for p in parts])
    )
    keys = F.filter(F.array(email, phone, name_address), lambda k: k.isNotNull())
    return customers.select("customer_id", F.explode(keys).alias("key"))


def customer_duplicate_clusters(t: Tables) -> DataFrame:
    """One row per customer record: its cluster (smallest id in it) and the cluster's size."""
    keys = contact_keys(t.customers)
    first = keys.groupBy("key").agg(F.min("customer_id").alias("first_id"))
    groups = connected_components(keys.join(first, "key").select("customer_id", "first_id"))
    labels = t.customers.join(groups, F.col("customer_id") == F.col("node"), "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("label")
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "customer_id", F.col("label").alias("cluster_id"), F.col("cluster_size").cast("bigint")
    )


def person_brand_report(t: Tables, period: Period, clusters: DataFrame | None = None) -> DataFrame:
    """The corrected customer report summed per person (cluster) and brand.

    Lines are first summed per customer record and brand, then the records of a
    person are folded together.
    """
    if clusters is None:
        clusters = customer_duplicate_clusters(t)
    lines = period_lines(t, period, ("customer_id",)).where(F.col("customer_id").isNotNull())
    lines = lines.join(t.customers.select("customer_id"), "customer_id", "left_semi")
    lines = with_brand(lines.select("customer_id", "product_id", "quantity", "list_price"), t)
    per_record = lines.groupBy("customer_id", "brand_name").agg(
        F.sum("quantity").alias("units"), F.sum(gross_value()).alias("gross")
    )
    return (
        per_record.join(clusters.select("customer_id", "cluster_id"), "customer_id")
        .groupBy("cluster_id", "brand_name")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("records"),
            int_sum("units").alias("bicycles_purchased"),
            money_sum(F.col("gross"), 2).alias("order_value"),
        )
    )


def merged_persons(customers: DataFrame, clusters: DataFrame) -> DataFrame:
    """One row per person with the number of ``records``; the other columns are those of ``customers``.

    Names, phone and email each come from the latest record that has them. The address comes from one
    record as a whole: the latest with a street, or the latest of all. Values stay as they are stored.
    """
    age = F.struct("created_at", "customer_id")
    single = ["first_name", "last_name", "phone", "email"]
    address = ["street", "city", "state", "zip_code"]
    persons = (
        customers.join(clusters.select("customer_id", "cluster_id"), "customer_id")
        .groupBy("cluster_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            *[F.max_by(c, F.when(F.col(c).isNotNull(), age)).alias(c) for c in single],
            F.max_by(F.struct(*address), F.struct(F.col("street").isNotNull().alias("has_street"), age.alias("age"))).alias("address"),
            F.min("created_at").alias("created_at"),
        )
    )
    return persons.select(
        F.col("cluster_id").alias("customer_id"), "records", *single, *[F.col(f"address.{c}") for c in address], "created_at"
    )


def merge_duplicate_customers(t: Tables, folder: str) -> DataFrame:
    """Write ``customers`` with one record per person and ``store_orders`` that point to them; return the persons with their orders.

    A person has the smallest id of its records. Orders without a customer or of an unknown one stay as
    they are. Both tables replace those of an earlier run in ``folder``, so they must not be read from there.
    """
    spark = t.customers.sparkSession
    clusters = store(customer_duplicate_clusters(t), "customer-clusters").rows
    persons = store(merged_persons(t.customers, clusters), "persons").rows
    conform(persons, "customers").write.mode("overwrite").parquet(f"{folder}/customers.parquet")

    # Few records are merged into others; all other orders keep their customer without a match.
    moved = clusters.where("customer_id <> cluster_id").select("customer_id", "cluster_id")
    orders = t.store_orders.join(moved, "customer_id", "left")
    orders = orders.withColumn("customer_id", F.coalesce("cluster_id", "customer_id"))
    conform(orders, "store_orders").write.mode("overwrite").parquet(f"{folder}/store_orders.parquet")

    written = spark.read.parquet(f"{folder}/store_orders.parquet")
    counts = written.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    return persons.join(counts, "customer_id", "left").withColumn("orders", F.coalesce("orders", F.lit(0)))
