"""Helpers for running Python functions over Arrow batches of text in size-bounded slices."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at twice SLICE_BYTES, unless the session already sets a limit.

    Batches are allocated off-heap and copied into each Python worker, so they add to executor memory usage.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, str(2 * SLICE_BYTES))


def slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch on row boundaries into slices of up to SLICE_BYTES plus at most one more text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert a binary array to a list, replacing nulls with empty bytes."""
    return [text or b"" for text in texts.to_pylist()]


def map_texts(
    func: Callable[..., Sequence],
    return_type: str,
    text_col: Column,
    *extra_cols: Column,
) -> Column:
    """Apply ``func`` as an Arrow UDF, passing it a list of UTF-8 texts and one list per column in ``extra_cols``."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def map_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *extra_arrays = batch if isinstance(batch, tuple) else [batch]
            for rows in slices(texts):
                yield pa.array(
                    func(
                        as_bytes(texts[rows]),
                        *(arr[rows].to_pylist() for arr in extra_arrays),
                    ),
                    arrow_type,
                )
            # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer cannot inline it into a filter and evaluate it twice.
    return arrow_udf(map_slices, spark_type).asNondeterministic()(
        text_col.cast("binary"), *extra_cols
    )


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object along with its class definition. Python workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickledValue(cloudpickle.dumps(value)))


class _PickledValue(bytes):
    """A pickled payload that deserializes to the original object when this wrapper is unpickled."""

    def __reduce__(self) -> tuple:
        return pickle.loads, (bytes(self),)
