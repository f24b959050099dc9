"""TSV and report formats for word counts, both sorted by word in UTF-8 byte order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlex.sources.text import read_lines, write_sorted_lines

# Minimum width of the report's right-aligned count field.
COUNT_WIDTH = 7


def write_tsv(counts_df: DataFrame, path: str) -> None:
    """Write unquoted `word<TAB>n` lines to a folder that must not already exist."""
    write_sorted_lines(counts_df, "word", F.concat_ws("\t", "word", "n"), path)


def read_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read `word` and `n` from files written by `write_tsv`."""
    count_str = F.substring_index("line", "\t", -1)
    return read_lines(spark, path).select(
        F.left("line", F.length("line") - F.length(count_str) - 1).alias("word"),
        count_str.cast("long").alias("n"),
    )


def write_report(counts_df: DataFrame, path: str) -> None:
    """Write a report to a new folder, with a right-aligned count, a space and a word per line."""
    count_str = F.col("n").cast("string")
    padding = F.repeat(F.lit(" "), COUNT_WIDTH - F.length(count_str))
    line = F.concat(padding, count_str, F.lit(" "), "word")
    write_sorted_lines(counts_df, "word", line, path)
