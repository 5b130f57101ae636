"""Streaming jobs over the order and line streams.

Orders and lines are read as file streams in ``loaded_at`` order (one or more
Parquet files per table; the file source takes them oldest first). Every job
keeps its progress in a checkpoint folder, so a stopped job restarts from its
last committed micro-batch with nothing lost or counted twice.

Jobs that need lines with their orders share :func:`match_lines`. Each micro-batch
is stored first, then its rows are matched with the stored ones near their order ids,
so a line waits for its order, or an order for its lines, however long. What a job
keeps are tables: a micro-batch writes only the rows that it changed, to a partition of
its own, and the newest row of each key counts. A rerun of a batch after a failure
replaces its own partition. These steps are batch queries in the caller's session, since
a stream's own session has no adaptive execution.

De-duplication keeps its keys in Spark's state store. A session from
:func:`spokeline.session.build_session` has it in RocksDB on the executors' disks, so
it may outgrow their memory. Spark's own default, in memory, does for small shops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from spokeline.functions.columns import gross_value, net_value
from spokeline.operators.id_ranges import rows_near
from spokeline.operators.stored import path_exists, store
from spokeline.session import fit_shuffles
from spokeline.sources.files import declared_schema

LINE_KEY = ["order_id", "item_id"]
ARRIVAL = "is_header boolean, order_id bigint, item_id int, loaded_at timestamp"


def table_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``<folder>/<table>*.parquet``, files or folders of part files, as a stream with the declared schema.

    Files that are older than those read before count too; Spark skips them after a week by default.
    """
    reader = spark.readStream.schema(declared_schema(table)).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{table}*.parquet")


def _drain(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a stream until its sources are drained, from where the last run with this checkpoint stopped."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _append_batch(log: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        # One log partition per micro-batch; a replayed batch replaces its own partition.
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(log)

    return handle


# Line de-duplication ---------------------------------------------------------------

def first_copies_stream(lines: DataFrame) -> DataFrame:
    """Each line in the micro-batch that first brings it, as the earliest copy there; for update mode.

    The state holds when each line was first and last seen. Update mode passes on the lines
    of the present micro-batch, and those seen at one time only are new in it.
    """
    values = [c for c in lines.columns if c not in (*LINE_KEY, "loaded_at")]
    seen = lines.withColumn("batch_time", F.current_timestamp()).groupBy(*LINE_KEY).agg(
        *[F.min_by(c, "loaded_at").alias(c) for c in values],
        F.min("loaded_at").alias("loaded_at"),
        F.min("batch_time").alias("first_seen"),
        F.max("batch_time").alias("last_seen"),
    )
    return seen.where("first_seen = last_seen").drop("first_seen", "last_seen")


def streaming_line_dedup(
    spark: SparkSession, source: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Pass each line on once, as its first-arriving copy, appending new lines to ``output``."""
    lines = table_stream(spark, source, "order_items", max_files_per_trigger)
    new = first_copies_stream(lines)
    _drain(new.writeStream.outputMode("update").foreachBatch(_append_batch(output)), checkpoint)
    return spark.read.schema(new.schema).parquet(output).select(*new.columns)


# Lines matched to their orders ----------------------------------------------------------

ORDER_VALUES = ["store_id", "customer_id", "order_date"]
LINE_VALUES = ["product_id", "quantity", "list_price", "discount"]


def _first_copies(rows: DataFrame, keys: list[str], values: list[str], since: str) -> DataFrame:
    """Each key once, as its earliest-loaded copy, with the micro-batch that first brought it as ``since``."""
    # Few rows are copies: collapsing them where they are read would fill a hash table with all others.
    rows = rows.repartition("order_id")
    return rows.groupBy(*keys).agg(*[F.min_by(c, "loaded_at").alias(c) for c in values], F.min("batch_id").alias(since))


def match_lines(
    spark: SparkSession,
    source: str,
    work: str,
    handle: Callable[[DataFrame, DataFrame, int], None],
    max_files_per_trigger: int | None = None,
) -> None:
    """Call ``handle(lines, orders, batch_id)`` for each micro-batch until the sources are drained.

    ``lines`` are those whose order is known since this micro-batch, with its columns; ``orders``
    are those that are new in it. Over all micro-batches each line and each order comes once.
    """
    lines = table_stream(spark, source, "order_items", max_files_per_trigger).withColumn("is_header", F.lit(False))
    orders = table_stream(spark, source, "store_orders", max_files_per_trigger)
    orders = orders.select("order_id", *ORDER_VALUES, "loaded_at", F.lit(True).alias("is_header"))
    arrivals = lines.unionByName(orders, allowMissingColumns=True)
    arrived = f"{work}/arrivals"
    stored = StructType([*arrivals.schema, StructField("batch_id", LongType())])

    def match(batch: DataFrame, batch_id: int) -> None:
        _append_batch(arrived)(batch.sortWithinPartitions("order_id"), batch_id)
        rows = spark.read.schema(stored).parquet(arrived)
        fit_shuffles(spark, rows)
        rows = rows.where(F.col("batch_id") <= batch_id)
        if batch_id > 0:
            ids = rows.where(F.col("batch_id") == batch_id).select("order_id")
            rows = rows_near(rows, ids).join(ids.distinct(), "order_id", "left_semi")
        headers = _first_copies(rows.where("is_header"), ["order_id"], ORDER_VALUES, "order_since")
        copies = _first_copies(rows.where("not is_header"), LINE_KEY, LINE_VALUES, "line_since")
        matched = copies.join(headers, "order_id").where(F.greatest("order_since", "line_since") == batch_id)
        handle(matched, headers.where(F.col("order_since") == batch_id), batch_id)

    _drain(arrivals.writeStream.foreachBatch(match), f"{work}/_checkpoints/arrivals")


def _add_to_totals(changes: DataFrame, keys: list[str], output: str, batch_id: int) -> None:
    """Write the new totals of the keys in ``changes``, whose other columns are sums, to the table ``output``."""
    values = [c for c in changes.columns if c not in keys]
    rows = changes.withColumn("changed", F.lit(True))
    if path_exists(changes.sparkSession, output):
        # A replayed batch replaces its own totals, so it adds to those of earlier batches.
        before = _read_totals(changes, output).where(F.col("batch_id") < batch_id)
        rows = rows.unionByName(current_totals(before, keys).withColumn("changed", F.lit(False)))
    totals = rows.groupBy(*keys).agg(
        *[F.sum(c).cast(changes.schema[c].dataType).alias(c) for c in values], F.max("changed").alias("changed")
    )
    # Written elsewhere first: the totals come from the table that they are added to.
    new = store(totals.where("changed").drop("changed"), "changed-totals")
    _append_batch(output)(new.rows, batch_id)
    new.discard()


def _read_totals(like: DataFrame, output: str) -> DataFrame:
    return like.sparkSession.read.schema(StructType([*like.schema, StructField("batch_id", LongType())])).parquet(output)


def current_totals(versions: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row of each key in a table of totals that micro-batches write their changes to."""
    values = [c for c in versions.columns if c not in (*keys, "batch_id")]
    # Most keys have few versions, so these are collapsed after the shuffle only.
    return versions.repartition(*keys).groupBy(*keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in values])


def streaming_store_daily_sales(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Net sales per store and order day, kept current as orders and lines stream in."""
    keys, output = ["store_id", "order_date"], f"{work}/store_daily_sales"

    def add(lines: DataFrame, orders: DataFrame, batch_id: int) -> None:
        sold = lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"), F.sum(net_value()).alias("net_sales"))
        days = orders.groupBy(*keys).agg(F.count(F.lit(1)).alias("orders")).unionByName(sold, allowMissingColumns=True)
        changes = days.groupBy(*keys).agg(
            F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
            F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
            F.sum("net_sales").cast("decimal(38,4)").alias("net_sales"),
        )
        _add_to_totals(changes, keys, output, batch_id)

    match_lines(spark, source, work, add, max_files_per_trigger)
    schema = "store_id bigint, order_date date, orders bigint, lines bigint, net_sales decimal(38,4), batch_id bigint"
    return current_totals(spark.read.schema(schema).parquet(output), keys)


def streaming_customer_brand_totals(
    spark: SparkSession, source: str, work: str, products: DataFrame, brands: DataFrame, max_files_per_trigger: int | None = None
) -> DataFrame:
    """All-time units and gross value per customer and brand, kept current as orders and lines stream in."""
    keys, output = ["customer_id", "brand_name"], f"{work}/customer_brand_totals"

    def add(lines: DataFrame, orders: DataFrame, batch_id: int) -> None:
        lines = lines.where(F.col("customer_id").isNotNull())
        lines = lines.join(products.select("product_id", "brand_id"), "product_id").join(brands, "brand_id")
        changes = lines.groupBy(*keys).agg(
            F.sum("quantity").cast("bigint").alias("bicycles_purchased"),
            F.sum(gross_value()).cast("decimal(38,2)").alias("order_value"),
        )
        _add_to_totals(changes, keys, output, batch_id)

    match_lines(spark, source, work, add, max_files_per_trigger)
    schema = "customer_id bigint, brand_name string, bicycles_purchased bigint, order_value decimal(38,2), batch_id bigint"
    return current_totals(spark.read.schema(schema).parquet(output), keys)


def streaming_new_product_alerts(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Announce each product's first sale, re-announcing it when a late line shows an earlier one.

    Each micro-batch appends the products whose first sale changed to an alert
    log; the current alert per product is its earliest logged sale.
    """
    log = f"{work}/new_product_alert_log"
    schema = "product_id bigint, first_sale_date date, first_store_id bigint, batch_id bigint"

    def announce(lines: DataFrame, orders: DataFrame, batch_id: int) -> None:
        sales = lines.where(F.col("product_id").isNotNull()).select(
            "product_id", F.col("order_date").alias("first_sale_date"), F.col("store_id").alias("first_store_id")
        )
        first = current_alerts(sales).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        if path_exists(spark, log):
            first = first.unionByName(spark.read.schema(schema).parquet(log).where(F.col("batch_id") < batch_id))
        # Of equal sales the one already announced is the smallest.
        best = first.groupBy("product_id").agg(F.min(F.struct("first_sale_date", "first_store_id", "batch_id")).alias("b"))
        changed = best.where(F.col("b.batch_id") == batch_id).select("product_id", "b.first_sale_date", "b.first_store_id")
        # Written elsewhere first: the alerts are compared with the log that they are added to.
        new = store(changed, "new-alerts")
        _append_batch(log)(new.rows, batch_id)
        new.discard()

    match_lines(spark, source, work, announce, max_files_per_trigger)
    return current_alerts(spark.read.schema(schema).parquet(log))


def current_alerts(log: DataFrame) -> DataFrame:
    """The latest alert per product: its earliest first-sale date and the smallest store that day."""
    best = log.groupBy("product_id").agg(F.min(F.struct("first_sale_date", "first_store_id")).alias("b"))
    return best.select("product_id", F.col("b.first_sale_date").alias("first_sale_date"), F.col("b.first_store_id").alias("first_store_id"))


def _append_unlogged(rows: DataFrame, keys: list[str], log: str, batch_id: int) -> None:
    """Log the rows whose ``keys`` no earlier micro-batch has logged."""
    if path_exists(rows.sparkSession, log):
        # A replayed batch replaces its own rows, so only those of earlier batches count as logged.
        logged = rows.sparkSession.read.schema(StructType([*rows.schema, StructField("batch_id", LongType())])).parquet(log)
        logged = logged.where(F.col("batch_id") < batch_id).select(*keys)
        rows = rows.join(logged, [rows[c].eqNullSafe(logged[c]) for c in keys], "left_anti")
    # Written elsewhere first: the rows are compared with the log that they are added to.
    new = store(rows, "unlogged")
    _append_batch(log)(new.rows, batch_id)
    new.discard()


def _late_lines(arrivals: DataFrame, wait: Column) -> DataFrame:
    """Each line, by its earliest copy, whose order has no header loaded within ``wait`` of it."""
    arrivals = arrivals.repartition("order_id")  # before copies collapse, as few rows are copies
    lines = arrivals.where("not is_header").groupBy(*LINE_KEY).agg(F.min("loaded_at").alias("line_loaded_at"))
    headers = arrivals.where("is_header").groupBy("order_id").agg(F.min("loaded_at").alias("header_arrived_at"))
    in_time = F.coalesce(F.col("header_arrived_at") <= F.col("line_loaded_at") + wait, F.lit(False))
    return lines.join(headers, "order_id", "left").where(~in_time).select(*LINE_KEY, "line_loaded_at", "header_arrived_at")


def _log_late_lines(spark: SparkSession, arrived: str, log: str, wait: Column):
    """Log the lines whose wait has ended, looking only at those that this micro-batch can bear on.

    These are the lines that it brings, and the earlier ones whose wait ended since the last
    micro-batch. Stored arrivals are read near their order ids.
    """
    latest = f"{arrived}_latest"

    def handle(batch: DataFrame, batch_id: int) -> None:
        _append_batch(arrived)(batch.sortWithinPartitions("order_id"), batch_id)
        arrivals = spark.read.schema(f"{ARRIVAL}, batch_id bigint").parquet(arrived)
        fit_shuffles(spark, arrivals)
        ours = F.col("batch_id") == batch_id
        newest = [F.max(F.when(F.col("is_header") == kind, F.unix_micros("loaded_at"))) for kind in (True, False)]
        _append_batch(latest)(arrivals.where(ours).agg(newest[0].alias("header"), newest[1].alias("line")), batch_id)

        # A wait has ended once both streams have come past its end.
        marks = spark.read.schema("header bigint, line bigint, batch_id bigint").parquet(latest)
        before, now = (
            tuple(marks.where(F.col("batch_id") < upto).agg(F.max("header"), F.max("line")).first())
            for upto in (batch_id, batch_id + 1)
        )
        if None in now:
            return
        ended = F.timestamp_micros(F.lit(min(now))) - wait
        since = F.lit(True) if None in before else F.col("loaded_at") >= F.timestamp_micros(F.lit(min(before))) - wait
        touched = arrivals.where(~F.col("is_header") & (F.col("loaded_at") < ended) & (ours | since))
        touched = store(touched.select("order_id").distinct(), "ended-waits")
        near = rows_near(arrivals, touched.rows).join(touched.rows, "order_id", "left_semi")
        late = _late_lines(near, wait).drop("header_arrived_at").where(F.col("line_loaded_at") < ended)
        _append_unlogged(late, LINE_KEY, log, batch_id)
        touched.discard()

    return handle


def late_order_headers(
    spark: SparkSession, source: str, work: str, wait_days: int = 3, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Flag lines whose order header has not arrived within ``wait_days`` of the line.

    Lines and headers are kept in a table as they arrive, and flags follow from
    all of it, so rows may come in any order and however late. Each micro-batch
    logs the lines whose wait has ended by then. The returned table holds the
    flags as they stand once the sources are drained: waits that are still
    running end there, a flag goes if a header loaded in time came in after it,
    and it is told when (if ever) the header arrived later.
    """
    lines = table_stream(spark, source, "order_items", max_files_per_trigger).select(
        F.lit(False).alias("is_header"), "order_id", "item_id", "loaded_at"
    )
    headers = table_stream(spark, source, "store_orders", max_files_per_trigger).select(
        F.lit(True).alias("is_header"), "order_id", F.lit(None).cast("int").alias("item_id"), "loaded_at"
    )
    wait = F.expr(f"INTERVAL {int(wait_days)} DAYS")
    arrived = f"{work}/order_arrivals"
    arrivals = lines.unionByName(headers).writeStream
    _drain(arrivals.foreachBatch(_log_late_lines(spark, arrived, f"{work}/late_order_log", wait)), f"{work}/_checkpoints/order_arrivals")
    return _late_lines(spark.read.schema(ARRIVAL).parquet(arrived), wait)
