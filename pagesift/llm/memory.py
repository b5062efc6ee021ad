"""Prevent memory used outside the JVM heap from accumulating across tasks.

Python workers are reused across tasks, and their allocators retain memory freed by NumPy, Arrow and the
tokenizer. Unless it is released, each worker holds its peak memory from earlier stages for the executor's lifetime.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Below this input size, freed memory is better kept for reuse by the next call.
_LEAST_INPUT_BYTES = 2**18


def return_freed_memory() -> None:
    """Release this process's unused memory pages to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def apply_and_release_memory(
    transform: Callable, *inputs: pa.Table | pa.Array
) -> pa.Table | pa.Array:
    """Apply ``transform`` to a group or column, then release unused memory if the input is large."""
    result = transform(*inputs)
    if sum(data.get_total_buffer_size() for data in inputs) >= _LEAST_INPUT_BYTES:
        return_freed_memory()
    return result


def with_memory_release(transform: BatchTransform) -> BatchTransform:
    """Wrap a ``mapInArrow`` transform to release unused memory at the end of each task."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from transform(batches)
        return_freed_memory()

    return wrapper


@contextmanager
def small_batches(spark: SparkSession, n_bytes: int = 6 * 2**20) -> Iterator[None]:
    """Limit Arrow batch size for actions in this context, since both the JVM and the worker hold batch copies."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is not None:
        # Don't override an explicit session setting.
        yield
        return
    spark.conf.set(_BATCH_BYTES_SETTING, n_bytes)
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_BYTES_SETTING)
