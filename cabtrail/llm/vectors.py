"""Embedding vectors as exact integers, for operators whose results must not depend on rounding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Integer components stay within this size, so that sums over some thousand products fit 64 bits.
LARGEST = 1 << 25


def usable_vectors(df: DataFrame, id_col: str, vector_col: str, *others: str) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows whose vector has no null, NaN or infinite component, and ``others``."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    chosen = df.where(F.col(vector_col).isNotNull() & finite)
    return chosen.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), *others)


def whole_numbers(vectors: pa.ListArray, scale: float, width: int | None = None) -> np.ndarray:
    """``floor(scale * x)`` of every component, one vector a row; behind the end of a shorter vector stand zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    made = np.zeros((len(vectors), max(lengths.max(initial=0), width or 0)), np.int64)
    values = np.floor(vectors.flatten().to_numpy() * scale).clip(-LARGEST, LARGEST)
    made[np.arange(made.shape[1]) < lengths[:, None]] = values
    return made


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` with all rows of ``b``, exactly."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 1 << 53:
        # No sum can be rounded, so fast floating-point products are exact.
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def runs(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The rows of a partition in batches of ``rows``; the last one may be shorter."""
    waiting, size = [], 0
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, rows - size)
            batch = batch.slice(part.num_rows)
            waiting.append(part)
            size += part.num_rows
            if size == rows:
                yield pa.concat_batches(waiting)
                waiting, size = [], 0
    if size:
        yield pa.concat_batches(waiting)
