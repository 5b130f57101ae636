"""Where jobs write their tables and files when the caller names no location."""

from __future__ import annotations

from pyspark.sql import SparkSession

from spokeline.session import checkpoint_dir


def output_path(spark: SparkSession, name: str) -> str:
    """``<spokeline.output.dir>/<name>``, or a folder under the shared checkpoint folder.

    The checkpoint folder is the cluster's shared storage, so outputs written
    there survive the loss of any one executor.
    """
    base = spark.conf.get("spokeline.output.dir", None)
    if not base:
        base = checkpoint_dir(spark).rstrip("/") + "/spokeline-output"
    return f"{base.rstrip('/')}/{name}"
