"""Helpers for processing Arrow data in bounded-size batches within a Spark task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**23


def prefer_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES``, unless the session sets its own limit.

    Each task holds several copies of a batch outside the JVM heap, and full documents fill Spark's
    default of 64 MB. The setting is read at execution time, so it is left set on the session.
    It never affects results.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous items, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_value_lengths(values: pa.Array) -> np.ndarray:
    """Return the element count of each list or the byte length of each string, with 0 for null."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64)


def bounded_slices(lengths: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose items have a total length of at most ``limit``.

    An item longer than the limit gets its own slice.
    """
    offsets, start = lengths_to_offsets(lengths), 0
    while start < len(lengths):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], column_name: str, limit: int
) -> Batches:
    """Split batches by applying ``bounded_slices`` to the value lengths of one column."""
    for batch in batches:
        for row_slice in bounded_slices(get_value_lengths(batch[column_name]), limit):
            yield batch[row_slice]


def binary_to_numpy(
    values: pa.Array, dtype: np.dtype | type | str = np.uint8
) -> np.ndarray:
    """Return a zero-copy NumPy view of the concatenated values of a binary array."""
    large_values = values.cast(pa.large_binary())
    _, offsets, data = large_values.buffers()
    start, stop = np.frombuffer(offsets, np.int64)[
        [large_values.offset, large_values.offset + len(large_values)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:stop].view(dtype)


def numpy_to_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split an array into binary values of ``lengths`` elements. Inverse of ``binary_to_numpy``."""
    offsets = lengths_to_offsets(lengths) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key_column: str) -> Batches:
    """Rebatch rows sorted by an integer key so that no key spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key_column].to_numpy()
        if last_group_start := int(np.searchsorted(keys, keys[-1])):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
