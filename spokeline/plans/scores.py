"""Customers scored on how recently, how often and for how much they bought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.functions.columns import money_sum, net_value
from spokeline.model import Tables
from spokeline.operators.lines import lines_of
from spokeline.operators.stored import store

SCORES = 5


def values_at(rows: DataFrame, column: str, key: str, places: list[int]) -> list:
    """The values of ``column`` at the given places (from 1) in ascending order.

    The rows are sorted over all tasks, ties by ``key`` so that a frequent value is spread too, and stored with
    their place in their partition. Only the partitions' sizes and the wanted values reach the driver.
    """
    in_order = rows.select(column, key).orderBy(column, key).select(column, F.monotonically_increasing_id().alias("place"))
    stored = store(in_order, f"sorted-{column.replace('_', '-')}").rows
    partition = F.shiftrightunsigned("place", 33)  # the id's upper bits
    sizes = stored.groupBy(partition.alias("partition")).count().orderBy("partition").collect()
    wanted, before = {}, 0
    for part in sizes:
        wanted |= {(part.partition << 33) + p - before - 1: p for p in places if before < p <= before + part["count"]}
        before += part["count"]
    found = {wanted[r.place]: r[column] for r in stored.where(F.col("place").isin(list(wanted))).collect()}
    return [found[p] for p in places]


def _score(customers: DataFrame, column: str, n: int) -> Column:
    """1 plus the whole part of ``5 * b / n``, with ``b`` customers strictly below.

    At least ``m`` customers are below a value exactly if the ``m``-th smallest value is, so four values decide.
    """
    places = [-(-k * n // SCORES) for k in range(1, SCORES)]
    kind = customers.schema[column].dataType
    score = F.lit(1)
    for limit in values_at(customers, column, "customer_id", places) if n else []:
        score = score + (F.col(column) > F.lit(limit).cast(kind)).cast("int")
    return score


def customer_value_scores(t: Tables) -> DataFrame:
    """Each customer's last order date, orders and net value, each with a score from 1 to 5 among all customers."""
    orders = t.store_orders.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id", "order_date")
    items = t.order_items.select("order_id", "item_id", "quantity", "list_price", "discount", "loaded_at")
    per_order = (
        lines_of(orders, items, how="left")
        .groupBy("order_id", "customer_id", "order_date")
        .agg(F.sum(net_value()).alias("net_value"))
    )
    per_customer = per_order.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(money_sum(F.col("net_value"), 4), F.lit(0)).cast("decimal(38,4)").alias("net_value"),
    )
    customers = store(per_customer, "customer-values").rows
    n = customers.count()
    return customers.select(
        "*",
        _score(customers, "last_order_date", n).alias("recency_score"),
        _score(customers, "orders", n).alias("frequency_score"),
        _score(customers, "net_value", n).alias("value_score"),
    )
