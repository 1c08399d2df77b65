"""Tables that change while others read them: immutable parts, and a small list of the parts in use.

A change writes new folders and then adds one row to the list of versions,
which names the parts of every table. That row is the only switch: a reader
keeps the version it started with, and a change that broke off before it
leaves nothing that anyone reads. Rows that only accumulate come in parts of
their own; rows that change are kept in buckets by id, and only the buckets
that a change touches are written again.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderledger.sources.storage import new_folder, path_exists, write_parquet

VERSION = "version bigint, parts string"
MOST_PARTS = 64


class Version:
    """One state of the tables: the folders that hold each table's parts."""

    def __init__(self, spark: SparkSession, number: int, parts: dict[str, dict[str, str]]):
        self.spark, self.number, self.parts = spark, number, parts

    def read(self, table: str, schema: StructType | str) -> DataFrame:
        """The rows of ``table``; no rows if nothing was written to it yet."""
        return self._load(list(self.parts.get(table, {}).values()), schema)

    def _load(self, paths: list[str], schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)


class Change(Version):
    """The next version while its parts are written; ``publish`` makes it the current one."""

    def __init__(self, last: Version, number: int, folder: str):
        super().__init__(last.spark, number, {t: dict(p) for t, p in last.parts.items()})
        self.folder = folder

    def use(self, table: str, path: str) -> None:
        """Take a table as it lies in ``path``, without copying it."""
        self.parts[table] = {"start": path}

    def append(self, table: str, rows: DataFrame) -> None:
        """Add rows, if any, as a part of their own; when there are too many parts, the added ones become one."""
        if rows.isEmpty():
            return
        parts, path = self.parts.setdefault(table, {}), new_folder(self.spark, table, self.folder)
        added = [k for k in parts if k != "start"]
        if len(added) >= MOST_PARTS:
            rows = self._load([parts.pop(k) for k in added], rows.schema).unionByName(rows)
        write_parquet(rows, path)
        parts[path.rsplit("-", 1)[-1]] = path

    def replace(self, table: str, rows: DataFrame) -> None:
        """Use ``rows`` as the whole table, for small state that changes throughout."""
        path = new_folder(self.spark, table, self.folder)
        write_parquet(rows, path)
        self.parts[table] = {"all": path}

    def upsert(self, table: str, rows: DataFrame, key: list[str], buckets: int = 64) -> None:
        """Put ``rows`` in place of those with the same key; only their buckets are written again."""
        parts, path = self.parts.setdefault(table, {}), new_folder(self.spark, table, self.folder)
        numbered = rows.withColumn("bucket", F.pmod(F.xxhash64(*key), F.lit(buckets)))
        touched = [str(r.bucket) for r in numbered.select("bucket").distinct().collect()]
        if not touched:
            return
        old = self._load([parts[b] for b in touched if b in parts], rows.schema).join(rows.select(*key), key, "left_anti")
        old = old.select(*rows.columns).withColumn("bucket", F.pmod(F.xxhash64(*key), F.lit(buckets)))
        old.unionByName(numbered).repartition("bucket").write.partitionBy("bucket").parquet(path)
        parts.update({b: f"{path}/bucket={b}" for b in touched})


class VersionedTables:
    """The versions under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def current(self) -> Version | None:
        """The newest published version; ``None`` before the first."""
        path = f"{self.folder}/versions"
        if not path_exists(self.spark, path):
            return None
        last = self.spark.read.schema(VERSION).parquet(path).agg(F.max(F.struct("version", "parts")).alias("v")).first().v
        return Version(self.spark, last.version, json.loads(last.parts)) if last else None

    def change(self, number: int | None = None) -> Change:
        """Start the next version from the current one."""
        last = self.current() or Version(self.spark, -1, {})
        return Change(last, last.number + 1 if number is None else number, self.folder)

    def publish(self, change: Change) -> Version:
        row = self.spark.createDataFrame([(change.number, json.dumps(change.parts))], VERSION)
        row.coalesce(1).write.mode("append").parquet(f"{self.folder}/versions")
        return Version(self.spark, change.number, change.parts)
