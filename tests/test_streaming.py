"""Streaming jobs, fed files in load order over several micro-batches and restarted
midway, end with the same tables as batch computations over all rows."""

import os
import shutil
import time

import duckdb
import pyarrow.parquet as pq
import pytest

from conftest import data_root
from helpers import assert_same_rows, duckdb_rows
from spokeline.session import JOB_SETTINGS
from spokeline.sources.files import read_tables
from spokeline.streaming import jobs as SJ

CHUNKS = 6


def split_by_load_time(root: str, dest: str, upto: int | None = None):
    """Write store_orders and order_items as CHUNKS files each, in loaded_at order,
    oldest first; ``upto`` writes only the first chunks (the rest arrive later)."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    lo, hi = con.execute(
        f"SELECT min(epoch_us(loaded_at)), max(epoch_us(loaded_at)) + 1 FROM read_parquet('{root}/order_items.parquet')"
    ).fetchone()
    step = (hi - lo) // CHUNKS + 1
    os.makedirs(dest, exist_ok=True)
    for i in range(CHUNKS if upto is None else upto):
        a, b = lo + i * step, lo + (i + 1) * step
        if i == CHUNKS - 1:
            b = 1 << 62
        if i == 0:
            a = -(1 << 62)
        for t in ("store_orders", "order_items"):
            path = f"{dest}/{t}-{i:03d}.parquet"
            if os.path.exists(path):
                continue
            tbl = con.execute(
                f"SELECT * FROM read_parquet('{root}/{t}.parquet') WHERE epoch_us(loaded_at) >= {a} AND epoch_us(loaded_at) < {b} ORDER BY loaded_at"
            ).to_arrow_table()
            pq.write_table(tbl, path)


@pytest.fixture(scope="module")
def source_root():
    return f"{data_root()}/sf0.001"


def _resume_run(run, scratch, root):
    """Run once over the first half of the files, then again after the rest arrive."""
    src = f"{scratch}/source"
    split_by_load_time(root, src, upto=CHUNKS // 2)
    run(src, f"{scratch}/work")
    split_by_load_time(root, src)
    return run(src, f"{scratch}/work")


STORE_DAILY_SQL = """
WITH l AS (SELECT DISTINCT order_id, item_id, quantity, list_price, discount FROM order_items),
o AS (SELECT DISTINCT order_id, store_id, order_date FROM store_orders),
lo AS (SELECT o.store_id, o.order_date, COUNT(*) AS lines, SUM(l.quantity * l.list_price * (1 - l.discount)) AS net
       FROM o JOIN l ON l.order_id = o.order_id GROUP BY ALL)
SELECT o.store_id, o.order_date, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COALESCE(ANY_VALUE(lo.lines), 0) AS BIGINT) AS lines, ANY_VALUE(lo.net) AS net_sales
FROM o LEFT JOIN lo ON lo.store_id = o.store_id AND lo.order_date = o.order_date
GROUP BY o.store_id, o.order_date
"""


def test_store_daily_sales_after_restart(spark, scratch, source_root):
    got = _resume_run(lambda s, w: SJ.streaming_store_daily_sales(spark, s, w, max_files_per_trigger=2), scratch, source_root)
    assert_same_rows(got.collect(), duckdb_rows(source_root, STORE_DAILY_SQL), "store_daily_sales")
    # Each micro-batch writes the days that it changed, not the whole table.
    written = spark.read.parquet(f"{scratch}/work/store_daily_sales").groupBy("batch_id").count().orderBy("batch_id").collect()
    assert len(written) > 2 and written[-1]["count"] < got.count() / 2


@pytest.fixture
def state_on_disk(spark):
    """The settings for the state of streams that the library's own sessions have."""
    ours = {k: v for k, v in JOB_SETTINGS.items() if "stateStore" in k}
    for k, v in ours.items():
        spark.conf.set(k, v)
    yield
    for k in ours:
        spark.conf.unset(k)


def test_line_dedup_after_restart(spark, scratch, source_root, state_on_disk):
    def run(src, work):
        return SJ.streaming_line_dedup(spark, src, f"{work}/out", f"{work}/ckpt", max_files_per_trigger=2)

    got = _resume_run(run, scratch, source_root)
    expected = duckdb_rows(
        source_root,
        "SELECT order_id, item_id, product_id, quantity, list_price, discount, loaded_at FROM order_items "
        "QUALIFY row_number() OVER (PARTITION BY order_id, item_id ORDER BY loaded_at) = 1",
    )
    assert_same_rows(got.collect(), expected, "line_dedup")


def test_line_dedup_keeps_first_copy_of_disagreeing_copies(spark, scratch):
    root = f"{data_root()}/odd"
    src = f"{scratch}/source"
    split_by_load_time(root, src)
    got = SJ.streaming_line_dedup(spark, src, f"{scratch}/out", f"{scratch}/ckpt", max_files_per_trigger=1)
    expected = duckdb_rows(
        root,
        "SELECT order_id, item_id, product_id, quantity, list_price, discount, loaded_at FROM order_items "
        "QUALIFY row_number() OVER (PARTITION BY order_id, item_id ORDER BY loaded_at) = 1",
    )
    assert_same_rows(got.collect(), expected, "line_dedup odd")


def test_new_product_alerts_after_restart(spark, scratch, source_root):
    got = _resume_run(lambda s, w: SJ.streaming_new_product_alerts(spark, s, w, max_files_per_trigger=2), scratch, source_root)
    expected = duckdb_rows(
        source_root,
        """SELECT i.product_id, MIN(o.order_date) AS first_sale_date,
                  arg_min(o.store_id, (o.order_date, o.store_id)) AS first_store_id
           FROM store_orders o JOIN order_items i ON i.order_id = o.order_id
           WHERE i.product_id IS NOT NULL GROUP BY i.product_id""",
    )
    assert_same_rows(got.collect(), expected, "new_product_alerts")
    # No sale is announced twice.
    log = spark.read.parquet(f"{scratch}/work/new_product_alert_log").drop("batch_id")
    assert log.count() == log.distinct().count()


def test_customer_brand_totals_after_restart(spark, scratch, source_root):
    t = read_tables(spark, source_root)
    got = _resume_run(
        lambda s, w: SJ.streaming_customer_brand_totals(spark, s, w, t.products, t.brands, max_files_per_trigger=2),
        scratch,
        source_root,
    )
    expected = duckdb_rows(
        source_root,
        """WITH l AS (SELECT DISTINCT order_id, item_id, product_id, quantity, list_price FROM order_items)
           SELECT o.customer_id, b.brand_name, CAST(SUM(l.quantity) AS BIGINT), SUM(l.quantity * l.list_price)
           FROM store_orders o JOIN l ON l.order_id = o.order_id JOIN products p ON p.product_id = l.product_id
           JOIN brands b ON b.brand_id = p.brand_id WHERE o.customer_id IS NOT NULL GROUP BY ALL""",
    )
    assert_same_rows(got.collect(), expected, "customer_brand_totals")


LATE_LINES_SQL = """
WITH l AS (SELECT order_id, item_id, MIN(loaded_at) AS t FROM order_items GROUP BY ALL)
SELECT l.order_id, l.item_id, l.t, (SELECT MIN(o.loaded_at) FROM store_orders o WHERE o.order_id = l.order_id) AS arrived
FROM l
WHERE NOT EXISTS (SELECT 1 FROM store_orders o WHERE o.order_id = l.order_id AND o.loaded_at <= l.t + INTERVAL 3 DAY)
"""


def test_late_order_headers(spark, scratch, source_root):
    src = f"{scratch}/source"
    split_by_load_time(source_root, src)
    got = SJ.late_order_headers(spark, src, f"{scratch}/work", max_files_per_trigger=2)
    assert_same_rows(got.collect(), duckdb_rows(source_root, LATE_LINES_SQL), "late_order_headers")
    ended = """ AND l.t + INTERVAL 3 DAY <
        LEAST((SELECT MAX(loaded_at) FROM order_items), (SELECT MAX(loaded_at) FROM store_orders))"""
    logged = spark.read.parquet(f"{scratch}/work/late_order_log").select("order_id", "item_id", "line_loaded_at")
    assert_same_rows(logged.collect(), [r[:3] for r in duckdb_rows(source_root, LATE_LINES_SQL + ended)], "late_order_log")


def test_late_order_headers_with_older_files_last(spark, scratch, source_root):
    split_by_load_time(source_root, f"{scratch}/all")
    os.makedirs(f"{scratch}/source")
    for chunks in (range(CHUNKS // 2, CHUNKS), range(CHUNKS // 2)):
        for k in chunks:
            for t in ("store_orders", "order_items"):
                shutil.copy(f"{scratch}/all/{t}-{k:03d}.parquet", f"{scratch}/source")
        got = SJ.late_order_headers(spark, f"{scratch}/source", f"{scratch}/work", max_files_per_trigger=2)
    assert_same_rows(got.collect(), duckdb_rows(source_root, LATE_LINES_SQL), "late_order_headers")


def test_tables_stored_as_folders_with_disagreeing_copies(spark, scratch):
    """Part files hold the rows in any order; of copies of a line the earliest counts."""
    root = f"{data_root()}/odd"
    tables = read_tables(spark, root).by_name()
    for name in ("store_orders", "order_items"):
        tables[name].repartition(3).write.parquet(f"{scratch}/source/{name}.parquet")
    got = SJ.streaming_store_daily_sales(spark, f"{scratch}/source", f"{scratch}/work")
    first_copies = """SELECT * FROM order_items
        QUALIFY row_number() OVER (PARTITION BY order_id, item_id ORDER BY loaded_at) = 1"""
    expected = STORE_DAILY_SQL.replace("SELECT DISTINCT order_id, item_id, quantity, list_price, discount FROM order_items", first_copies)
    assert_same_rows(got.collect(), duckdb_rows(root, expected), "folders")


def test_files_older_than_those_read_before(spark, scratch):
    folder, out = f"{scratch}/in", f"{scratch}/out"
    lines = pq.read_table(f"{data_root()}/odd/order_items.parquet")
    os.makedirs(folder)
    for name, rows, age in (("new", lines[:9], 0), ("old", lines[9:], 400)):
        path = f"{folder}/order_items-{name}.parquet"
        pq.write_table(rows, path)
        os.utime(path, (time.time() - age * 86400,) * 2)
        stream = SJ.table_stream(spark, folder, "order_items").writeStream.option("checkpointLocation", f"{scratch}/at")
        stream.trigger(availableNow=True).start(out).awaitTermination()
    assert spark.read.parquet(out).count() == len(lines)
