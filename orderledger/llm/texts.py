"""Helpers for operators that read whole texts inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

CHUNK_BYTES = 1 << 18  # small enough for a processor's cache


def share_code(df: DataFrame) -> DataFrame:
    """``df``, after letting Python workers on the same file system import this package from where it lies."""
    settings, root = df.sparkSession.sparkContext.environment, str(Path(__file__).parents[2])
    paths = [p for p in settings.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        settings["PYTHONPATH"] = os.pathsep.join([*paths, root])
    return df


class Memo(dict):
    """Results of ``compute`` by argument, at most ``limit`` of them.

    When half as many are new, those before them go; what is still in use comes back first.
    """

    def __init__(self, compute: Callable[[Any], Any], limit: int = 1_000_000):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, key: Any) -> Any:
        value = self.older[key] if key in self.older else self.compute(key)
        if 2 * len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def chunks(texts: Sequence[str | None], most: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``most`` characters each; a longer text is a range of its own."""
    begin = size = 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if i > begin and size + n > most:
            yield begin, i
            begin, size = i, 0
        size += n
    if begin < len(texts):
        yield begin, len(texts)


def text_slices(batch: pa.RecordBatch, text: int | str, most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts have about ``most`` bytes each, so that few texts at a time need be Python strings."""
    ends = np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    begin = 0
    while begin < batch.num_rows:
        end = max(begin + 1, int(np.searchsorted(ends, most + (ends[begin - 1] if begin else 0), side="right")))
        yield batch.slice(begin, end - begin)
        begin = end


def map_texts(
    df: DataFrame, keep: Sequence[str], text: str, schema: str,
    function: Callable[[], Callable[[list[str | None]], Iterable[Sequence[Any]]]],
) -> DataFrame:
    """One output row for each row of ``df``: the columns ``keep``, then what ``function`` gives for its text.

    ``function`` is called once in each task and returns a function from a
    list of texts to one sequence of values for each column of ``schema``.
    """
    kept = share_code(df).select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").cast("string").alias("_text"))
    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1])
    whole = f"{names}, {schema}" if keep else schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = function()
        for batch in batches:
            for rows in text_slices(batch, batch.num_columns - 1):
                columns = [pa.array(c, f.type) for c, f in zip(apply(rows.column(len(keep)).to_pylist()), fields, strict=True)]
                yield pa.RecordBatch.from_arrays([*rows.columns[: len(keep)], *columns], names=[*keep, *(f.name for f in fields)])

    fields = list(to_arrow_schema(df.sparkSession.createDataFrame([], schema).schema))
    return kept.mapInArrow(run, whole)


def fold(key: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(F.col(f"`{key}`").cast("string").cast("binary")) % folds
