"""Shared pytest fixtures for the Spark session and test data directories."""

import pytest

from kithlex.session import build_session
from kithlex.sources.tables import SCHEMAS
from tests import odd_rows
from tests.support import (
    TINY_LIMITS,
    configured,
    get_sample_data_dir,
    read_table_rows,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "kithlex-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a non-UTC zone to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            # Test jobs are too short to benefit from full JIT optimization.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.codegen.cache.maxEntries": "2000",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(spark, tmp_path_factory):
    """Write the smallest sample tables with edge-case rows appended and return the directory."""
    sample_dir = get_sample_data_dir("sf0.001")
    tables = {
        name: read_table_rows(sample_dir, name) + odd_rows.TABLES[name]
        for name in SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def tiny_limits(spark):
    """Lower thresholds so small inputs trigger skew handling for high-degree nodes and hot keys."""
    with configured(spark, TINY_LIMITS):
        yield
