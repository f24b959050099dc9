"""Readers and writers for plain text files, with one row per line.

All readers accept files, folders and glob patterns, and list folders recursively. Like Spark,
they skip files and folders whose names start with an underscore or a dot.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kithlex.functions import charsets

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# `monotonically_increasing_id` stores the row index within a partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1

# Spark's default open cost of 4 MB per file limits a task to 32 files, however small they are.
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
_OPEN_COST = 128 << 10


def base_name(path: Column | str) -> Column:
    """Return the text after the last slash of a path or URL."""
    return F.substring_index(path, "/", -1)


def source_path(uri_col: str = "_metadata.file_path") -> Column:
    """Return the URL-decoded path of each row's source file."""
    return F.url_decode(F.replace(uri_col, F.lit("+"), F.lit("%2B")))


def scan_files(
    spark: SparkSession, paths: str | list[str], file_format: str, **options: str
) -> DataFrame:
    """Read files in the given Spark format with recursive file lookup."""
    return spark.read.load(paths, file_format, recursiveFileLookup=True, **options)


@contextmanager
def many_files_per_task(spark: SparkSession) -> Iterator[None]:
    """Lower the file open cost so scans in the `with` block pack up to ~1,000 small files per task.

    Has no effect if the session already sets its own open cost.
    """
    if spark.conf.get(_OPEN_COST_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_OPEN_COST_SETTING, _OPEN_COST)
    try:
        yield
    finally:
        spark.conf.unset(_OPEN_COST_SETTING)


def read_mixed_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read mixed-encoding text as `line`, `charset` and `file`, including blank lines.

    Lines end at CRLF, CR or LF. Each is decoded as UTF-8, falling back to ISO-8859-1 if invalid.
    """
    raw_line = F.col("value")
    return scan_files(spark, paths, "text").select(
        charsets.decoded(raw_line).alias("line"),
        charsets.detect_charset(raw_line).alias("charset"),
        source_path().alias("file"),
    )


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Return only the `line` column of `read_mixed_lines`."""
    return read_mixed_lines(spark, paths).select("line")


def read_corpus(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read text files as `dataset` (the file's base name) and `line`."""
    return read_mixed_lines(spark, paths).select(
        base_name("file").alias("dataset"), "line"
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read `line_no` and `line`, numbering lines from 1 across files in name order.

    Only LF ends a line, so carriage returns are preserved. Lines are numbered within each file
    split and then offset by the line count of the preceding splits.
    """
    split_keys = ["file_path", "file_block_start"]
    lines_df = scan_files(spark, path, "text", lineSep="\n").select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.col("value").alias("line"),
    )
    offsets_df = (
        lines_df.groupBy(split_keys)
        .agg(F.count("*").alias("n"))
        .select(
            *split_keys,
            (F.sum("n").over(Window.orderBy(*split_keys)) - F.col("n")).alias("offset")
        )
    )
    split_line_no = F.row_number().over(
        Window.partitionBy(*split_keys).orderBy("position")
    )
    return (
        lines_df.withColumn("position", F.monotonically_increasing_id())
        .join(offsets_df, split_keys)
        .select((F.col("offset") + split_line_no).alias("line_no"), "line")
    )


def write_lines(lines_df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write `line` as LF-terminated UTF-8, preserving row order. Nulls become blank lines.

    Readers strip a leading byte-order mark (BOM), so an extra BOM is prepended to any file
    whose content starts with that character.
    """
    line = F.col("line")
    is_first_line = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK) == 0
    line_with_bom = F.when(
        is_first_line & line.startswith(BYTE_ORDER_MARK),
        F.concat(F.lit(BYTE_ORDER_MARK), line),
    )
    lines_df.select(line_with_bom.otherwise(line).alias("line")).write.mode(mode).text(
        path
    )


def write_sorted_lines(
    df: DataFrame, sort_key: str, line: Column, path: str, mode: str = "errorifexists"
) -> None:
    """Write one line per row, sorted ascending by `sort_key` across files in name order."""
    write_lines(df.orderBy(sort_key).select(line.alias("line")), path, mode)
