"""Incremental word counts over the latest downloaded version of each file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlex.functions.tokens import Tokenizer
from kithlex.operators.words.counts import word_counts
from kithlex.sources.downloads import RECENCY_COLUMNS, get_latest_files, decode_lines
from kithlex.storage.merge import get_newer_rows
from kithlex.storage.scratch import materialize
from kithlex.storage.store import Store, Table

WORD_COUNTS = Table(
    "word_counts", "word STRING, n BIGINT, n_datasets BIGINT", key=("word",)
)
COUNTED_FILES = Table(
    "counted_files",
    "dataset STRING, download_id BIGINT, fetched_ts TIMESTAMP, file_bytes BINARY",
    key=("dataset",),
)


def merge_downloads(store: Store, downloads: DataFrame) -> None:
    """Add counts from new files to `WORD_COUNTS` and subtract counts from superseded files.

    Words are split on ASCII whitespace. A word whose count drops to zero is deleted.
    """
    with store.change():
        newer_files = materialize(
            get_newer_rows(
                store, COUNTED_FILES, get_latest_files(downloads), RECENCY_COLUMNS
            )
        )
        versions = newer_files.selectExpr(
            "dataset",
            "stack(2, 1, file_bytes, -1, stored.file_bytes) AS (sign, file_bytes)",
        )
        version_key = ["dataset", "sign"]
        deltas = word_counts(
            decode_lines(versions, *version_key), Tokenizer.ASCII_WS, by=version_key
        )
        deltas = materialize(
            deltas.groupBy("word")
            .agg(F.expr("sum(sign * n) AS n"), F.expr("sum(sign) AS n_datasets"))
            .where("n != 0 OR n_datasets != 0")
        )
        totals = (
            store.read(WORD_COUNTS, among=deltas.select("word"))
            .unionByName(deltas)
            .groupBy("word")
            .agg(F.sum("n").alias("n"), F.sum("n_datasets").alias("n_datasets"))
        )
        store.write(WORD_COUNTS, totals, delete_if="n = 0")
        store.write(COUNTED_FILES, newer_files)
