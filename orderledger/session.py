"""Session settings the jobs are written for.

Jobs never create a session themselves; callers pass one. ``configure``
applies the settings the plans assume (UTC session zone, adaptive execution
with skew-join splitting) to an existing session, and ``local_session``
builds a small local session for command-line runs and tests.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, memory: str = "8g") -> SparkSession:
    """A local session; the checkpoint folder is set only where none is configured."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("orderledger")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.conf.get("spark.checkpoint.dir", None):
        folder = os.environ.get("ORDERLEDGER_CHECKPOINT_DIR") or tempfile.mkdtemp(prefix="orderledger-")
        spark.sparkContext.setCheckpointDir(folder)
    return spark
