"""Helpers for code that runs inside Spark tasks: size-bounded batches, broadcast values and flattened lists."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

Batches = Iterator[pa.RecordBatch]
Value = TypeVar("Value")

MAX_BATCH_BYTES = 2 * 2**20
# Per-row overhead added to the text size. It bounds the row count of a batch, however short the texts are.
_ROW_BYTES = 512
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to fit ``MAX_BATCH_BYTES``, unless the session already sets a size.

    Spark's default 64 MB batches are held in several copies outside the executor heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, MAX_BATCH_BYTES * 3 // 4)


def share(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast a value of bounded size with its class definitions, and return a loader to call once per task."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: cloudpickle.loads(broadcast.value)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a list into consecutive slices, each totalling less than ``limit`` plus the size of its last element."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def slice_texts_by_bytes(
    texts: pa.Array, limit: int = MAX_BATCH_BYTES
) -> Iterator[slice]:
    """Return consecutive slices of about ``limit`` bytes each, without splitting any text."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, limit
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``limit`` bytes in its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts_by_bytes(batch["text"], limit)
    )


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in a flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
