"""Small helpers for functions that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

from lookbook.llm.shingles import blocks


def sliced(batches: Iterator[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Slices of all batches with about ``limit`` bytes of ``column`` each, at least one row."""
    for batch in batches:
        yield from blocks(batch, column, limit)


def lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """An array column whose row ``i`` has the values up to ``ends[i]`` from the row before on."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)).astype(np.int32)), pa.array(values))


def with_columns(batch: pa.RecordBatch, drop: str, **added: pa.Array) -> pa.RecordBatch:
    """``batch`` without the column ``drop`` and with the ``added`` ones at its end."""
    kept = [(n, c) for n, c in zip(batch.schema.names, batch.columns, strict=True) if n != drop]
    return pa.RecordBatch.from_arrays([c for _, c in kept] + list(added.values()), [n for n, _ in kept] + list(added))


def output_schema(df: DataFrame, drop: str = "", **added: DataType) -> StructType:
    """Schema of ``with_columns`` on the rows of ``df``; any column may hold nulls."""
    kept = [StructField(f.name, f.dataType) for f in df.schema if f.name != drop]
    return StructType(kept + [StructField(name, kind) for name, kind in added.items()])
