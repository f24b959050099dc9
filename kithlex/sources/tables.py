"""The Parquet input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from kithlex.storage import files

SCHEMAS = {
    "adjacency_lines": "line_no BIGINT, line STRING",
    "friend_links": "user_id BIGINT, friend_id BIGINT, since_ts TIMESTAMP",
    "friend_events": (
        "event_id BIGINT, user_id BIGINT, friend_id BIGINT, event_kind STRING,"
        " event_ts TIMESTAMP, arrived_ts TIMESTAMP"
    ),
    "lookup_requests": "request_id BIGINT, user_id BIGINT, asked_ts TIMESTAMP",
    "book_lines": "dataset STRING, line_no BIGINT, line STRING, loaded_ts TIMESTAMP",
    "book_genres": "dataset STRING, genre STRING",
    "book_files": "download_id BIGINT, url STRING, fetched_ts TIMESTAMP, file_bytes BINARY",
    "run_timings": (
        "run_id BIGINT, dataset STRING, engine STRING, iteration INT, started_ts TIMESTAMP,"
        " elapsed_s DOUBLE, error_text STRING"
    ),
    "documents": "doc_id BIGINT, text STRING",
}

# Spark's minimum file split size. Inputs with fewer bytes per core leave some cores idle.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path under `data_dir`, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files with the schema of the named table."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to a new folder and return the written table."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from `data_dir`."""
    return read_table(spark, table_path(data_dir, name), name)


def load_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table and repartition it if small. Use when per-row processing is expensive."""
    return repartition_if_small(load(spark, data_dir, name), table_path(data_dir, name))


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition `df` only if its source files are too small to be split across all cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if files.size(df.sparkSession, path) < num_cores * _MIN_SPLIT_BYTES:
        return df.repartition(num_cores)
    return df
