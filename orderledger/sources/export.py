"""Report export: ordered rows under a header row, with a caption sidecar.

A report is written as CSV part files, in report order, with a header row
naming the layout columns, to a new folder; the request's filter captions
go beside it. Numbers are written as plain decimal text, missing text as
``''`` and missing numbers as 0. Every export goes to a folder of its own; for
a request that was exported before, a small list then points to the new one.
So a repeated request replaces its earlier export, and whoever still reads
that one is not disturbed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderledger.sources.storage import new_folder, shared_dir
from orderledger.sources.versions import VersionedTables

# Every value is quoted, and quotes are doubled, so any text reads back as it was.
CSV = {"header": True, "quoteAll": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_NUMERIC = (T.DecimalType, T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType)


def report_cells(rows: DataFrame, layout: tuple[str, ...]) -> list:
    """Layout columns as written cells: blanks and zeros for missing values, plain number text."""
    cells = []
    for name in layout:
        dtype = rows.schema[name].dataType
        if isinstance(dtype, _NUMERIC):
            cells.append(F.coalesce(F.col(name), F.lit(0).cast(dtype)).cast("string").alias(name))
        else:
            cells.append(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name))
    return cells


def export_report(rows: DataFrame, layout: tuple[str, ...], folder: str, captions: DataFrame | None = None,
                  order_col: str = "row_no", headers: tuple[str, ...] | None = None) -> str:
    """Write ``rows`` (with a dense ``order_col``) in that order under a header row.

    ``folder`` must not exist yet. Writes ``<folder>/rows`` (CSV part files
    with a header, ``order_col`` first, range-partitioned so part files follow
    the report order) and ``<folder>/captions``. ``headers`` are the header
    captions in layout order (the column names when absent); reading back
    goes by position, so any language's captions can be used.
    """
    names = headers or layout
    cells = [c.alias(n) for c, n in zip(report_cells(rows, layout), names)]
    out = rows.orderBy(order_col).select(F.col(order_col).cast("string").alias(order_col), *cells)
    out.write.mode("errorifexists").options(**CSV).csv(f"{folder}/rows")
    if captions is not None:
        captions.orderBy("pos").coalesce(1).write.mode("errorifexists").options(**CSV).csv(f"{folder}/captions")
    return folder


def read_export(spark, folder: str, schema: T.StructType, order_col: str = "row_no") -> DataFrame:
    """Read an exported report back with its types, in written order."""
    text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = spark.read.schema(text).options(**CSV, multiLine=True).csv(f"{folder}/rows")
    typed = raw.select(*[
        F.coalesce(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType)
        else F.col(f.name).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])
    return typed.orderBy(order_col)


def exports_of(spark: SparkSession, report: str, request: Any, base: str | None = None) -> VersionedTables:
    """The exports of one request of a report; ``request`` is anything whose ``repr`` tells requests apart."""
    digest = hashlib.sha256(repr(request).encode()).hexdigest()[:32]
    return VersionedTables(spark, f"{base or shared_dir(spark)}/orderledger/exports/{report}-{digest}")


def current_export(spark: SparkSession, report: str, request: Any, base: str | None = None) -> str | None:
    """The folder of the newest export of a request, if it was ever exported."""
    version = exports_of(spark, report, request, base).current()
    return version.parts["export"]["start"] if version else None


def replace_export(spark: SparkSession, report: str, request: Any, write: Callable[[str], Any], base: str | None = None) -> str:
    """Let ``write`` fill a new folder, then make it the current export of the request; returns the folder."""
    exports = exports_of(spark, report, request, base)
    folder = new_folder(spark, report, exports.folder)
    write(folder)
    change = exports.change()
    change.use("export", folder)
    exports.publish(change)
    return folder
