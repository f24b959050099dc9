"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing a table truncates lineage, protects against executor loss, and gives the optimizer
accurate size statistics for choosing a join strategy. Each application writes its scratch tables
to its own subfolder, which is deleted on exit.
"""

import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from kithlex.settings import is_local
from kithlex.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A materialized table and the metrics observed while writing it.
MaterializedResult = tuple[DataFrame, dict[str, Any]]

_application_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. Only local mode falls back to the temp folder."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).resolve().as_uri()


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared folder, creating it on first use."""
    with _lock:
        parent = get_shared_folder(spark).rstrip("/")
        cache_key = (spark.sparkContext.applicationId, parent)
        if cache_key not in _application_folders:
            folder = files.ManagedFolder(spark, parent, "kithlex")
            folder.create_until_exit()
            _application_folders[cache_key] = folder.path
        return _application_folders[cache_key]


def new_scratch_folder(spark: SparkSession, label: str) -> files.ManagedFolder:
    """A folder that does not exist yet and lasts until the application or its scope ends."""
    return files.ManagedFolder(
        spark, _scope.get() or get_application_folder(spark), label
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return the path of a folder allocated by `new_scratch_folder`."""
    return new_scratch_folder(spark, label).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the `with` block's scratch tables on exit. Required for long-running jobs.

    DataFrames created in the block cannot be used after it exits.
    """
    folder = new_scratch_folder(spark, "scope")
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def _write(rows: DataFrame, path: str, **metrics: Column) -> MaterializedResult:
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        )
    rows.write.parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return materialized_df, observation.get if metrics else {}


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and return a DataFrame backed by a scratch table."""
    return materialize_with_metrics(rows)[0]


def materialize_with_metrics(rows: DataFrame, **metrics: Column) -> MaterializedResult:
    """Materialize `rows` and compute the `metrics` aggregates in the same pass."""
    return _write(rows, new_scratch_path(rows.sparkSession, "table"), **metrics)


def materialize_in_scope(
    spark: SparkSession, work: Callable[[], DataFrame], **metrics: Column
) -> MaterializedResult:
    """Materialize the result of `work` with metrics, then delete its intermediate tables."""
    path = new_scratch_path(spark, "table")
    with scratch_scope(spark):
        return _write(work(), path, **metrics)


class IterationState:
    """Checkpointed state of an iterative algorithm. Only the latest state is kept on disk."""

    def __init__(self) -> None:
        self._folder: files.ManagedFolder | None = None

    def advance(self, rows: DataFrame, **metrics: Column) -> MaterializedResult:
        """Materialize the next state with metrics, then delete the previous state."""
        folder = new_scratch_folder(rows.sparkSession, "state")
        result = _write(rows, folder.path, **metrics)
        if self._folder is not None:
            self._folder.remove()
        self._folder = folder
        return result


class IterationOutput:
    """Append-only output of an iterative algorithm, written in parts and readable as one table."""

    def __init__(self, first: DataFrame):
        self._path = new_scratch_path(first.sparkSession, "parts")
        self.parts: list[DataFrame] = []
        self.add(first)

    def add(self, rows: DataFrame, **metrics: Column) -> MaterializedResult:
        """Materialize `rows` as a new part and return it with the observed metrics."""
        part_df, metric_values = _write(
            rows, f"{self._path}/{len(self.parts)}", **metrics
        )
        self.parts.append(part_df)
        return part_df, metric_values

    def all_parts(self) -> DataFrame:
        """Read all parts written so far in a single scan."""
        first = self.parts[0]
        reader = first.sparkSession.read.schema(first.schema)
        return reader.parquet(self._path, recursiveFileLookup=True)
