"""Small made-up tables for tests, shaped like the real ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from orderledger.sources.tables import SCHEMAS


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A DataFrame with the table's schema; columns left out of a row are NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def d(x) -> Decimal:
    return Decimal(str(x))


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def utc(text: str) -> dt.datetime:
    """A zoned instant, as the feeds' ``fetched_at`` holds."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
