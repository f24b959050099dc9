"""The corpus as a table of decoded lines, in which a newer download replaces its dataset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlex.sources.downloads import (
    RECENCY_COLUMNS,
    get_latest_files,
    decode_lines,
    failed_downloads,
    split_raw_lines,
)
from kithlex.storage.merge import get_newer_rows
from kithlex.storage.scratch import materialize
from kithlex.storage.store import Store, Table

LINES = Table(
    "corpus_lines",
    "dataset STRING, line_no BIGINT, line STRING, charset STRING",
    key=("dataset", "line_no"),
)
LOADED_FILES = Table(
    "loaded_files",
    "dataset STRING, download_id BIGINT, fetched_ts TIMESTAMP, n_lines BIGINT",
    key=("dataset",),
)
FAILED_DOWNLOADS = Table(
    "failed_downloads",
    "download_id BIGINT, url STRING, fetched_ts TIMESTAMP",
    key=("download_id",),
)


def ingest(store: Store, downloads: DataFrame) -> None:
    """Upsert a batch of downloads into `LINES` and record failures in `FAILED_DOWNLOADS`.

    Stored lines are never read: when a new file version is shorter, the stale lines to delete
    are derived from the previous version's recorded line count.
    """
    with store.change():
        newer_files = get_newer_rows(
            store, LOADED_FILES, get_latest_files(downloads), RECENCY_COLUMNS
        )
        newer_files = materialize(
            newer_files.withColumn("n_lines", F.size(split_raw_lines()))
        )
        stale_lines = newer_files.where("stored.n_lines > n_lines").selectExpr(
            "dataset", "explode(sequence(n_lines + 1, stored.n_lines)) AS line_no"
        )
        lines = decode_lines(newer_files, "dataset").unionByName(
            stale_lines, allowMissingColumns=True
        )
        store.write(LINES, lines, delete_if="line IS NULL")
        store.write(LOADED_FILES, newer_files)
        store.write(FAILED_DOWNLOADS, failed_downloads(downloads))
