"""Helpers for running Arrow functions on size-bounded batches in Spark tasks."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlex.executors import ship_package
from kithlex.llm.arrays import lengths_to_offsets
from kithlex.settings import task_count
from kithlex.storage import scratch

# Small enough that arrays using eight bytes per input byte still fit in the CPU cache.
SLICE_BYTES = 1 << 18

# A batch includes the row that crosses this limit, and its buffer grows by doubling. A limit
# slightly below a power of two therefore needs half the buffer of one at that power of two.
_TRANSFER_BYTES = 7 << 19

# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
_ROW_BYTES = 8

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package to executors and cap the Arrow batch size unless it is already configured.

    With Spark's 64 MB default, every task holds several times that amount off-heap.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(_TRANSFER_BYTES))


def _use_system_memory_pool() -> None:
    """Make Arrow use the same allocator as NumPy, so each can reuse memory the other frees."""
    pa.set_memory_pool(pa.system_memory_pool())


def _trim_heap() -> None:
    """Release the worker's free heap memory to the OS if the C library supports it."""
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def _sizes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )


def slice_by_bytes(
    column: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a string or binary column into slices of at most `max_bytes`, or one oversized row."""
    offsets = lengths_to_offsets(_sizes(column))
    start = 0
    while start < len(column):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with at most `max_bytes` in `column`, or one oversized row.

    Every batch except the last is as full as possible, regardless of the input batch sizes.
    """

    def concat_and_split(parts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        combined = pa.concat_batches(parts)
        return [
            combined[row_slice]
            for row_slice in slice_by_bytes(combined[column], max_bytes)
        ]

    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += _sizes(batch[column]).sum()
        if buffered_bytes > max_bytes:
            buffer = concat_and_split(buffer)
            while len(buffer) > 1:
                yield buffer.pop(0)
            buffered_bytes = _sizes(buffer[0][column]).sum()
    if buffer:
        yield from concat_and_split(buffer)


def map_partitions(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """Apply a function that takes and returns an iterator of record batches to each partition."""
    _prepare_session(df.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _use_system_memory_pool()
        yield from function(batches)
        _trim_heap()

    return df.mapInArrow(run, schema)


def repartition_groups(df: DataFrame, key: str) -> DataFrame:
    """Assign groups numbered from 0 to partitions round-robin. Hash partitioning would cause skew."""
    keyed_df = df.withColumn(key, F.col(key).cast("int"))
    return keyed_df.repartitionById(task_count(df.sparkSession), key)


def balanced_group_count(spark: SparkSession, total_size: int, group_size: int) -> int:
    """Return a group count that divides evenly across tasks and keeps groups within `group_size`."""
    n_tasks = task_count(spark)
    return n_tasks * (total_size // (group_size * n_tasks) + 1)


def map_groups(df: DataFrame, key: str, function: Callable, schema: str) -> DataFrame:
    """Apply a table-to-table function to each group after `repartition_groups`.

    Callers must bound the group size.
    """
    _prepare_session(df.sparkSession)

    def run(table: pa.Table) -> pa.Table:
        _use_system_memory_pool()
        return function(table)

    return repartition_groups(df, key).groupBy(key).applyInArrow(run, schema)


def map_group_pairs(
    left: DataFrame, right: DataFrame, key: str, function: Callable, schema: str
) -> DataFrame:
    """Like `map_groups`, but cogroup two DataFrames by key. Either side of a group may be empty."""
    _prepare_session(left.sparkSession)

    def run(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        _use_system_memory_pool()
        return function(left_table, right_table)

    # `toDF` gives each side distinct attributes, even if one is derived from the other.
    left, right = (
        repartition_groups(side, key).toDF(*side.columns).groupBy(key)
        for side in (left, right)
    )
    return left.cogroup(right).applyInArrow(run, schema)


def make_sliced_udf(
    function: Callable[..., pa.Array], return_type: str, max_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `function` per `slice_by_bytes` slice of its first argument."""
    _prepare_session(SparkSession.active())

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        _use_system_memory_pool()
        row_slices = slice_by_bytes(columns[0], max_bytes)
        return pa.concat_arrays(
            [
                function(*(column[row_slice] for column in columns))
                for row_slice in row_slices
            ]
        )

    return F.arrow_udf(apply_in_slices, return_type)


def materialize(df: DataFrame, **metrics: Column) -> scratch.MaterializedResult:
    """Materialize `df` like `scratch.materialize_with_metrics`, then clean up its shuffle files."""
    return materialize_result(df.sparkSession, lambda: df, **metrics)


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame], **metrics: Column
) -> scratch.MaterializedResult:
    """Like `materialize` for the result of `build_df`, but also drop the scratch tables it created."""
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return scratch.materialize_in_scope(spark, build_df, **metrics)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
