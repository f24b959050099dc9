"""Helpers for document DataFrames, which have `doc_id` and `text` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Non-null composite join key. Two rows share a key only if both their id and text match.
ROW_KEY = ["key_id", "key_hash"]


def doc_id() -> Column:
    """Return the `doc_id` column cast to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def row_key() -> list[Column]:
    """Return the `ROW_KEY` columns, used to join results back even with null or duplicate ids."""
    return [
        F.coalesce(doc_id(), F.lit(0)).alias("key_id"),
        F.xxhash64(doc_id(), text()).alias("key_hash"),
    ]


def nest_with_row_key(docs: DataFrame) -> DataFrame:
    """Select `ROW_KEY` and nest all input columns in a `row` struct to avoid name collisions."""
    return docs.select(*row_key(), F.struct("*").alias("row"))


def total_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, plus eight bytes of overhead per row."""
    return docs.agg(F.sum(F.octet_length(text()).cast("long") + 8)).first()[0] or 0
