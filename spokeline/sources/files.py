"""Read the eight source tables from Parquet files with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokeline.model import TABLE_KEYS, TABLE_NAMES, TABLE_SCHEMAS, Tables
from spokeline.session import fit_shuffles

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType, T.FloatType, T.DoubleType)
_TEMPORAL = (T.DateType, T.TimestampType, T.TimestampNTZType)


_SIMPLE_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "smallint": T.ShortType(),
    "tinyint": T.ByteType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def declared_type(ddl: str) -> T.DataType:
    """The Spark type of a declared column type such as ``bigint`` or ``decimal(10,2)``."""
    if ddl.startswith("decimal("):
        p, s = ddl[len("decimal(") : -1].split(",")
        return T.DecimalType(int(p), int(s))
    return _SIMPLE_TYPES[ddl]


def declared_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(n, declared_type(d), True) for n, d in TABLE_SCHEMAS[table]])


def _castable(source: T.DataType, target: T.DataType) -> bool:
    if type(source) is type(target):
        return True
    if isinstance(target, _NUMERIC) and isinstance(source, _NUMERIC):
        return True
    if isinstance(target, _TEMPORAL) and isinstance(source, _TEMPORAL):
        return True
    return False


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` from ``df`` and cast them to the declared types.

    A missing column or a stored type that cannot stand for the declared one
    raises ``ValueError`` before any data is read.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for name, ddl in TABLE_SCHEMAS[table]:
        if name not in stored:
            raise ValueError(f"table {table!r} has no column {name!r}")
        target = declared_type(ddl)
        if not _castable(stored[name], target):
            raise ValueError(
                f"column {table}.{name} is stored as {stored[name].simpleString()}, "
                f"which cannot be read as {ddl}"
            )
        c = F.col(name)
        cols.append((c if stored[name] == target else c.cast(target)).alias(name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    return conform(spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet"), table)


def read_tables(spark: SparkSession, root: str | Tables) -> Tables:
    """Read ``<root>/<table>.parquet`` for each of the eight tables; tables that are read already are returned as they are.

    Reads are lazy: only the columns and row groups a report needs are scanned.
    """
    if isinstance(root, Tables):
        return root
    tables = Tables(**{t: read_table(spark, root, t) for t in TABLE_NAMES})
    fit_shuffles(spark, tables.order_items)
    return tables


def kept_table(df: DataFrame, table: str) -> DataFrame:
    """Rows a report reads: null keys dropped and one row kept per key value.

    ``order_items`` copies are left in place: a report takes each line once
    itself, since some jobs need to see every copy.
    """
    keys = TABLE_KEYS[table]
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    df = df.where(not_null)
    if table == "order_items":
        return df
    return df.dropDuplicates(list(keys))


def kept_tables(tables: Tables) -> Tables:
    """The tables without rejected rows. Any job takes them in place of a folder."""
    return Tables(**{name: kept_table(df, name) for name, df in tables.by_name().items()})


def key_check(df: DataFrame, table: str) -> DataFrame:
    """One row of row counts for ``table``: read, null keys, repeated keys, kept.

    ``key_repeats`` counts rows beyond the first per key value; for
    ``order_items`` the key is ``(order_id, item_id)``, so copies count.
    """
    keys = TABLE_KEYS[table]
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    # Group by the key itself (null keys group together), then fold the groups:
    # one shuffle of partial counts, however the keys are distributed.
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).withColumn("null_key", null_key)
    counts = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce(F.sum(F.when(F.col("null_key"), F.col("n"))), F.lit(0)).cast("bigint").alias("key_nulls"),
        F.coalesce(F.sum(F.when(~F.col("null_key"), F.col("n") - 1)), F.lit(0)).cast("bigint").alias("key_repeats"),
    )
    return counts.select(
        F.lit(table).alias("table_name"),
        "rows_read",
        "key_nulls",
        "key_repeats",
        (F.col("rows_read") - F.col("key_nulls") - F.col("key_repeats")).alias("rows_kept"),
    )


def load_report(tables: Tables) -> DataFrame:
    """Per-table row counts and rejected rows for all eight tables (eight rows)."""
    out = None
    for name, df in tables.by_name().items():
        part = key_check(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def load_tables(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Read the eight tables under ``root`` and report rows read, null keys, repeats and rows kept."""
    return load_report(read_tables(spark, root))
