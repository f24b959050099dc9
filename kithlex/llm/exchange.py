"""Shuffle hashes as packed, sorted runs instead of one Spark row per hash.

The 64-bit hashes are range-partitioned. Each batch sorts and pre-aggregates its entries, so even
a hot key is emitted only once per batch, then sends one binary value to each range.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlex.llm import documents
from kithlex.llm.arrays import Ragged, run_start_mask, hash_to_bucket
from kithlex.llm.tasks import balanced_group_count

# Target text size per batch. A task needs about 20 times this much memory to process it.
BATCH_BYTES = 6 << 20


def assign_batches(docs: DataFrame, n_bytes: int) -> DataFrame:
    """Select `doc_id`, `text` and the row key, and add a `batch` id for routing responses back."""
    n_batches = balanced_group_count(docs.sparkSession, n_bytes, BATCH_BYTES)
    keyed_docs = docs.select(documents.doc_id(), documents.text(), *documents.row_key())
    return keyed_docs.withColumn("batch", F.pmod("key_hash", F.lit(n_batches)))


def partition_by_hash_range(
    hashes: np.ndarray, n_ranges: int, **columns: np.ndarray
) -> pa.Table:
    """Pack the columns into one row per non-empty hash `range`. `hashes` must be sorted."""
    ranges = hash_to_bucket(hashes, n_ranges)
    starts = np.flatnonzero(run_start_mask(ranges))
    offsets = np.append(starts, len(hashes))
    packed = {
        name: Ragged(values, offsets).to_arrow() for name, values in columns.items()
    }
    return pa.table({"range": ranges[starts].astype(np.int32), **packed})


def tag_with_batch(runs: pa.Table, batch: pa.Table) -> pa.Table:
    """Tag the rows from `partition_by_hash_range` with the id of the requesting batch."""
    return runs.append_column("batch", pa.repeat(batch["batch"][0], len(runs)))


def build_responses(
    runs: pa.Table, requests: Ragged, **columns: np.ndarray
) -> pa.Table:
    """Pack one value per requested entry from each column, keyed by the requesting batch."""
    packed = {
        name: Ragged(values, requests.offsets).to_arrow()
        for name, values in columns.items()
    }
    return pa.table({"batch": runs["batch"], "range": runs["range"], **packed})


def concat_runs(runs: pa.Table, column: str, dtype) -> np.ndarray:
    """Concatenate the entries of all runs into one array, ordered by hash range."""
    return Ragged.from_arrow(
        runs.select(["range", column]).sort_by("range")[column], dtype
    ).values
