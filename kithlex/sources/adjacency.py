"""Adjacency list text format: lines of the form `id<TAB>id,id,...`.

Used to read friend lists and write recommendations.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlex.functions.ids import parse_id, parse_ids
from kithlex.sources.text import read_lines, write_sorted_lines

_REJECT_REASON_EXPR = """CASE
    WHEN line IS NULL THEN 'null_line'
    WHEN line = '' THEN 'blank'
    WHEN NOT contains(line, chr(9)) THEN 'no_tab'
    WHEN user_id IS NULL THEN 'bad_user_id'
    WHEN friends IS NULL OR exists(friends, id -> id IS NULL) THEN 'bad_friend_id'
END"""


class InvalidLineError(ValueError):
    """Raised in strict mode when a line is not a valid adjacency list."""

    def __init__(self, line: str | None, reason: str, file: str):
        super().__init__(f"invalid adjacency line ({reason}) in {file}: {line!r}")
        self.line = line
        self.reason = reason
        self.file = file


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse `line`, adding `user_id`, `friends` and a rejection `reason` (null if valid).

    An empty second field yields an empty list, and any further fields are ignored. The list
    preserves order and duplicates.
    """
    fields = F.split("line", "\t", 3)
    parsed = F.struct(
        parse_id(F.get(fields, 0)).alias("user_id"),
        parse_ids(F.get(fields, 1)).alias("friends"),
    )
    # The generator blocks predicate pushdown, so each line is parsed only once.
    return lines_df.select("*", F.inline(F.array(parsed))).selectExpr(
        "*", f"{_REJECT_REASON_EXPR} AS reason"
    )


def parse_valid_lists(lines_df: DataFrame) -> DataFrame:
    """Return the valid rows, replacing `line` with `user_id` and `friends`."""
    return parse_lines(lines_df).where("reason IS NULL").drop("line", "reason")


def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the invalid lines unchanged, each with its first matching rejection `reason`."""
    return parse_lines(lines_df).where("reason IS NOT NULL").drop("user_id", "friends")


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid lines of adjacency list files as `user_id` and `friends`."""
    return parse_valid_lists(read_lines(spark, path))


def write_id_lists(
    df: DataFrame, column: str, path: str, mode: str = "errorifexists"
) -> None:
    """Write tab-separated `user_id` and `column`, sorted numerically by user across files."""
    write_sorted_lines(df, "user_id", F.concat_ws("\t", "user_id", column), path, mode)


def read_id_lists(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Read `write_id_lists` output as `user_id`, the list text in `column` and the raw `line`."""
    return read_lines(spark, path).select(
        F.substring_index("line", "\t", 1).cast("long").alias("user_id"),
        F.substring_index("line", "\t", -1).alias(column),
        "line",
    )
