"""Merge the shards' sorted windows by binary search to find duplicates across shards.

Each window is shuffled as a 128-bit digest of its bytes. Digests are range-partitioned and each
range is merged independently, so cost scales with the number of windows rather than shard pairs.
"""

from collections import deque
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from kithlex.llm import exchange
from kithlex.llm.arrays import Ragged, search_sorted_keys
from kithlex.llm.documents import ROW_KEY
from kithlex.llm.tasks import map_groups

SPAN_SCHEMA = "key_id long, key_hash long, start long, stop long"
RUN_SCHEMA = "range int, windows binary"

# Approximate upper bound on the number of windows in one hash range.
WINDOWS_PER_RANGE = 2 << 20

# Known duplicates are marked _NO_ORIGIN: other windows can match them, but they emit no span.
_WINDOW_DTYPE = np.dtype(
    [("digest", "S16"), ("key_id", "<i8"), ("key_hash", "<i8"), ("start", "<i4")]
)
_NO_ORIGIN = -1


def build_window_records(text: bytes, positions: np.ndarray, width: int) -> np.ndarray:
    """Build a digest record for the window at each position, leaving its origin unset."""
    digests = b"".join(
        [xxh3_128_digest(text[pos : pos + width]) for pos in positions.tolist()]
    )
    windows = np.zeros(len(positions), _WINDOW_DTYPE)
    windows["digest"], windows["start"] = np.frombuffer(digests, "S16"), _NO_ORIGIN
    return windows


def sorted_runs(windows: np.ndarray, n_ranges: int) -> pa.Table:
    """Partition a shard's distinct windows into one sorted run per hash range."""
    digest_words = np.ascontiguousarray(windows["digest"]).view(">u8").astype(np.uint64)
    high, low = digest_words[::2], digest_words[1::2]
    order = np.lexsort((low, high))
    return exchange.partition_by_hash_range(
        high[order], n_ranges, windows=windows.take(order)
    )


def merge_runs(runs: DataFrame, width: int) -> DataFrame:
    """Return the spans of windows that are unique within their shard but occur in another."""
    return map_groups(runs, "range", partial(_merge_range, width=width), SPAN_SCHEMA)


def _merge_range(runs: pa.Table, width: int) -> pa.Table:
    queue = deque(Ragged.from_arrow(runs["windows"], _WINDOW_DTYPE))
    duplicate_batches = [np.empty(0, _WINDOW_DTYPE)]
    while len(queue) > 1:
        left = queue.popleft().copy()
        right = queue.popleft()
        indices, matched = search_sorted_keys(left["digest"], right["digest"])
        matched_windows = np.concatenate([left[indices[matched]], right[matched]])
        duplicate_batches.append(
            matched_windows[matched_windows["start"] != _NO_ORIGIN]
        )
        left["start"][indices[matched]] = _NO_ORIGIN
        queue.append(np.insert(left, indices[~matched], right[~matched]))
    duplicates = np.concatenate(duplicate_batches)
    starts = duplicates["start"].astype(np.int64)
    keys = {name: np.ascontiguousarray(duplicates[name]) for name in ROW_KEY}
    return pa.table({**keys, "start": starts, "stop": starts + width})
