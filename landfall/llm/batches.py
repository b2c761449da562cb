"""Utilities for processing Arrow batches within a task, a few megabytes at a time."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 2 * 2**20
ID_TYPE = np.dtype("<u4")
_ROW_BYTES = 32


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from a data buffer and offsets. Inverse of `buffers`."""
    arrow_buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, arrow_buffers)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_run_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(sizes)[run_indices],
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each batch as soon as `column` reaches `target_bytes`.

    Rows are never split, and batch boundaries depend only on the rows, not on the input batching.
    """
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        offsets = sizes_to_offsets(_sizes(batch[column]) + _ROW_BYTES)
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes = remaining_bytes - (offsets[stop] - offsets[start])
            start = stop
            if remaining_bytes <= 0:
                full_batch = pa.concat_batches(pending)
                pending = []
                remaining_bytes = target_bytes
                yield full_batch
    if pending:
        yield pa.concat_batches(pending)


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Run `mapInArrow` on large rows, capping batch bytes and releasing memory after each task."""

    def map_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    _limit_arrow_batch_bytes(df.sparkSession)
    return df.mapInArrow(map_and_release, schema)


def map_slices(
    func_factory: Callable[[], Callable[..., pa.Array]],
    result_type: str,
    *columns: Column,
) -> Column:
    """Apply an Arrow UDF to slices of `columns`, sized by the bytes in the first column.

    `func_factory` runs once per task and returns the function to apply to each slice.
    """

    @F.arrow_udf(result_type)
    def apply_to_slices(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in rebatch_by_bytes(
            map(pa.RecordBatch.from_struct_array, structs), "input0"
        ):
            yield func(*batch.columns)
        release_memory()

    _limit_arrow_batch_bytes(SparkSession.active())
    return apply_to_slices(
        F.struct(*[column.alias(f"input{i}") for i, column in enumerate(columns)])
    )


def release_memory() -> None:
    """Release unused Arrow memory to the OS, as a reused Python worker would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _limit_arrow_batch_bytes(spark: SparkSession) -> None:
    # Spark defaults to 64 MB batches, which cost an executor several times that in off-heap memory.
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, str(SLICE_BYTES))


def _sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type):
        return pc.list_value_length(values).fill_null(0).to_numpy() * np.int64(
            ID_TYPE.itemsize
        )
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
