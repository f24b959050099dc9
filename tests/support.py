"""Helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kithlex import settings
from kithlex.sources.tables import SCHEMAS, table_path
from kithlex.storage import files, scratch

# Thresholds low enough for small datasets to exercise every code path for hubs and hot keys.
TINY_LIMITS = {
    settings.HOT_KEY_ROWS.key: "12",
    settings.SHORT_LIST_SIZE.key: "8",
    settings.PARTNERS_PER_TASK.key: "150",
    settings.POOLED_LISTS.key: "2",
    settings.BUCKET_BYTES.key: "2000",
    settings.TEXT_PER_TASK.key: "8000",
    settings.BROADCAST_ROWS.key: "50",
}


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as `sf0.01`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(minutes: float) -> datetime:
    """Return the timestamp the given number of minutes after 2024-07-01 00:00 UTC."""
    return datetime(2024, 7, 1, tzinfo=UTC) + timedelta(minutes=minutes)


@contextmanager
def configured(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session settings for the duration of a `with` block."""
    original_conf = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stop_before_commit() -> Iterator[None]:
    """Inject a failure between the data write and the commit, and assert that the block raises."""
    commit_failure = mock.patch.object(
        files, "write_record", side_effect=OSError("simulated stop")
    )
    with commit_failure, pytest.raises(Exception, match="simulated stop"):
        yield


@contextmanager
def scratch_sizes() -> Iterator[list[int]]:
    """Record the row count of each scratch table written inside the `with` block."""
    row_counts, original_write = [], scratch._write

    def counting_write(df, path, **metrics):
        table, observed_metrics = original_write(
            df, path, n_written=F.count("*"), **metrics
        )
        row_counts.append(observed_metrics.pop("n_written"))
        return table, observed_metrics

    with mock.patch.object(scratch, "_write", counting_write):
        yield row_counts


def _to_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame using a DDL schema or a table name, padding short rows with nulls."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all source tables to `folder` as Parquet. Unspecified tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


def _to_tuples(table: pa.Table) -> list[tuple]:
    def normalize_timezone(value):
        return value.replace(tzinfo=UTC) if isinstance(value, datetime) else value

    return list(
        zip(
            *(
                [normalize_timezone(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def read_table_rows(data_dir: str, name: str) -> list[tuple]:
    """Read a table's rows without using Spark."""
    return _to_tuples(pq.read_table(table_path(data_dir, name)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, comparing floats last so rounding error does not reorder them."""

    def sort_key(row):
        exact_key = [(0,) if v is None or isinstance(v, float) else (1, v) for v in row]
        return exact_key, [v for v in row if isinstance(v, float)]

    return sorted(rows, key=sort_key)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as sorted tuples, with timestamps in UTC."""
    return sort_rows(
        _to_tuples(result.toArrow() if isinstance(result, DataFrame) else result)
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, comparing floats to nine significant digits."""
    actual = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else sort_rows(actual)
    )
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_close, actual_row, expected_row))
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match a DuckDB query on the same tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        expected = pa.table(connection.sql(sql))
    assert [(f.name, f.type.id) for f in actual.schema] == [
        (f.name, f.type.id) for f in expected.schema
    ], f"got {actual.schema}, expected {expected.schema}"
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def read_output_bytes(folder: Path) -> bytes:
    """Read and concatenate the part files in `folder`, in filename order."""
    return b"".join(part.read_bytes() for part in sorted(folder.glob("part-*")))
