"""Raw downloaded files: `download_id`, `url`, `fetched_ts` and `file_bytes`.

The dataset name is the text after the last slash of the URL. A dataset can be downloaded
multiple times. Failed downloads have null `file_bytes`.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlex.functions import charsets
from kithlex.functions.tokens import split_lines
from kithlex.sources.tables import read_table
from kithlex.sources.text import base_name, scan_files, source_path
from kithlex.storage import files
from kithlex.storage.scratch import materialize

# Sort key that determines the latest download of a dataset.
RECENCY_COLUMNS = ("fetched_ts", "download_id")


def read_raw_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read binary files as downloads, using the modification time as `fetched_ts`.

    Empty files are included. The `file_bytes` column is limited to 2 GB per file.
    """
    scan_df = scan_files(spark, paths, "binaryFile")
    nonempty_df = scan_df.select(source_path(), "modificationTime", "content")
    nonempty_df = nonempty_df.toDF("url", "fetched_ts", "file_bytes")
    files_df = nonempty_df.union(
        _find_empty_files(spark, scan_df.inputFiles(), nonempty_df)
    )
    return files_df.select(F.xxhash64("url", "fetched_ts").alias("download_id"), "*")


def _find_empty_files(
    spark: SparkSession, input_files: list[str], scanned_df: DataFrame
) -> DataFrame:
    """Return the zero-byte files, which Spark lists but skips when scanning."""
    urls_df = spark.createDataFrame(
        pa.table({"uri": pa.array(input_files, pa.string())})
    ).select(F.regexp_replace(source_path("uri"), "^file:///", "file:/").alias("url"))
    skipped_urls = (
        row["url"]
        for row in urls_df.join(scanned_df, "url", "left_anti").toLocalIterator()
    )
    file_stats = [(url, *files.get_size_and_mtime(spark, url)) for url in skipped_urls]
    skipped_df = spark.createDataFrame(
        file_stats, "url STRING, length BIGINT, millis BIGINT"
    )
    return skipped_df.where("length = 0").select(
        "url", F.timestamp_millis("millis"), F.lit(b"")
    )


def is_parquet_table(path: str) -> bool:
    """Return whether the path refers to a Parquet table of downloads rather than raw files."""
    return path.rstrip("/").endswith(".parquet")


def read_downloads(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of downloads if the path ends in `.parquet`, and raw files otherwise."""
    return (
        read_table(spark, path, "book_files")
        if is_parquet_table(path)
        else read_raw_files(spark, path)
    )


def find_superseded_downloads(downloads_df: DataFrame) -> DataFrame:
    """Return `download_id` and `url` of superseded downloads without reading file contents."""
    latest_df = downloads_df.groupBy(base_name("url")).agg(
        F.max(F.struct(*RECENCY_COLUMNS))["download_id"]
    )
    superseded_df = downloads_df.join(
        latest_df.toDF("dataset", "download_id"), "download_id", "left_anti"
    )
    return materialize(superseded_df.select("download_id", "url"))


def failed_downloads(downloads_df: DataFrame) -> DataFrame:
    """Return the downloads with null `file_bytes`."""
    return downloads_df.where("file_bytes IS NULL").select(
        "download_id", "url", "fetched_ts"
    )


def get_latest_files(downloads_df: DataFrame) -> DataFrame:
    """Return the latest successful download for each dataset.

    The output columns are `dataset`, `download_id`, `fetched_ts` and `file_bytes`.
    """
    latest = F.max_by(
        F.struct("download_id", "fetched_ts", "file_bytes"), F.struct(*RECENCY_COLUMNS)
    )
    return (
        downloads_df.where("file_bytes IS NOT NULL")
        .groupBy(base_name("url").alias("dataset"))
        .agg(latest.alias("newest"))
        .select("dataset", "newest.*")
    )


def get_latest_files_by_id(downloads_df: DataFrame) -> DataFrame:
    """Like `get_latest_files`, but avoids sorting file contents. Requires unique download IDs."""
    successful_df = downloads_df.where("file_bytes IS NOT NULL")
    latest_df = successful_df.join(
        find_superseded_downloads(successful_df), "download_id", "left_anti"
    )
    return latest_df.select(
        base_name("url").alias("dataset"), *RECENCY_COLUMNS, "file_bytes"
    )


def decode_files(downloads_df: DataFrame) -> DataFrame:
    """Decode files into `download_id`, `text` and `charset`, detecting one charset per file."""
    file_bytes = F.col("file_bytes")
    return downloads_df.select(
        "download_id",
        charsets.decoded(file_bytes).alias("text"),
        charsets.detect_charset(file_bytes).alias("charset"),
    )


def split_raw_lines() -> Column:
    """Split `file_bytes` into undecoded lines with one character per byte."""
    return split_lines(
        charsets.strip_byte_order_mark(charsets.to_byte_string("file_bytes"))
    )


def decode_lines(files_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return `keep_cols`, `line_no`, `line` and `charset`, detecting the charset per line.

    A leading byte-order mark is dropped, and lines end at CRLF, CR or LF.
    """
    line_bytes = F.col("data")
    return (
        files_df.select(
            *keep_cols, F.posexplode(split_raw_lines()).alias("position", "piece")
        )
        .withColumn("data", charsets.from_byte_string("piece"))
        .select(
            *keep_cols,
            F.expr("position + 1L AS line_no"),
            charsets.decoded(line_bytes).alias("line"),
            charsets.detect_charset(line_bytes).alias("charset"),
        )
    )
