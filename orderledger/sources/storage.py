"""Where jobs write their own tables.

Jobs that must persist something (a new master-data snapshot, a rejects table,
a report export, a stored lookup reused by several reports) write under the
shared folder that the cluster names in ``spark.checkpoint.dir``. Each write
goes to a fresh folder, so a folder that another job may still be reading is
never overwritten; the written table is read back, which also cuts lineage.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for job output, from the session settings."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("spark.checkpoint.dir must name a shared folder for job output")
    return base.rstrip("/")


def new_folder(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A folder path that no earlier run used: ``<base>/orderledger/<name>-<unique>``."""
    root = (base or shared_dir(spark)).rstrip("/")
    return f"{root}/orderledger/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, resolved through Spark's reader (no data is read)."""
    try:
        spark.read.format("text").load(path)
        return True
    except AnalysisException:
        return False


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new folder and return the table read back from it."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, name: str, base: str | None = None) -> DataFrame:
    """Store ``df`` as a table in a fresh shared folder and reuse it from there."""
    return write_parquet(df, new_folder(df.sparkSession, name, base))
