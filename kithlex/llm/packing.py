"""Pack tokenized documents into training sequences using best-fit decreasing bin packing."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlex.llm import documents
from kithlex.llm.tasks import repartition_groups, map_partitions
from kithlex.llm.word_cache import ID_TYPE

_CHUNK_SCHEMA = "doc_id long, doc_tokens long, start long, length long, ids binary"


def pack_documents(
    docs: DataFrame,
    ids: Column,
    window: int = 2048,
    end_id: int | None = None,
    pool_bytes: int = 16 << 20,
) -> DataFrame:
    """Pack all document tokens into sequences of at most `window` tokens.

    `docs` must have `doc_id` and `text`; `ids` is an expression for a row's packed token ids, to
    which `end_id` is appended. Only documents longer than the window are split, into full-window
    chunks and a remainder. Chunks are hash-partitioned into pools of about `pool_bytes` of text,
    and each pool is packed independently in one streaming pass, longest chunk first.

    Returns one row per chunk: `doc_id`, `doc_tokens`, the chunk's `start` in the document, its
    `length` and `ids`, its `sequence_id`, and its `offset` in that sequence. Sequence ids are not
    contiguous.

    Documents with no tokens produce no chunks. Null and duplicate `doc_id`s are packed normally.
    Equal-length chunks are ordered by `doc_id` and `start`, so results do not depend on input
    partitioning. Null `ids` are treated as empty, other columns are ignored, and empty input
    returns no rows.
    """
    if window < 1:
        raise ValueError("window must be positive")
    n_pools = documents.total_bytes(docs) // pool_bytes + 1
    end_bytes = b"" if end_id is None else np.array(end_id, ID_TYPE).tobytes()
    ids = F.concat(F.coalesce(ids, F.lit(b"")), F.lit(end_bytes))
    tokenized = docs.select(documents.doc_id(), ids.alias("ids"))
    pool = F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(n_pools))
    chunks = _split_into_chunks(tokenized, window).withColumn("pool", pool)
    sorted_chunks = repartition_groups(chunks, "pool").sortWithinPartitions(
        "pool", F.desc("length"), "doc_id", "start", "doc_tokens", "ids"
    )
    pack_partition = partial(_assign_sequences, window=window, n_pools=n_pools)
    return map_partitions(
        sorted_chunks, pack_partition, f"{_CHUNK_SCHEMA}, sequence_id long, offset long"
    )


def build_sequences(
    chunks: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate the chunks from `pack_documents` into one row per sequence.

    Returns `sequence_id`, the padded `ids`, and the chunk `lengths`.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            F.rpad(concatenated_ids, window * ID_TYPE.itemsize, padding).alias("ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


class OpenWindows:
    """Track a pool's open windows in a segment tree indexed by remaining capacity.

    Each node stores the maximum remaining capacity of any window in its range.
    """

    def __init__(self, window: int):
        self._window = window
        self._leaves = 1 << window.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[int]] = {}
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fit window, or a new one. Return the window id and offset."""
        if self._tree[1] < length:
            window_id, capacity = self._opened, self._window
            self._opened += 1
        else:
            capacity = self._tightest(length)
            window_id = self._by_room[capacity].pop()
            if not self._by_room[capacity]:
                self._set(capacity, 0)
        if capacity > length:
            self._by_room.setdefault(capacity - length, []).append(window_id)
            self._set(capacity - length, capacity - length)
        return window_id, self._window - capacity

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._leaves

    def _set(self, capacity: int, value: int) -> None:
        node = self._leaves + capacity
        while node and self._tree[node] != value:
            self._tree[node] = value
            value = max(value, self._tree[node ^ 1])
            node //= 2


def _split_into_chunks(tokenized: DataFrame, window: int) -> DataFrame:
    bytes_per_id = ID_TYPE.itemsize
    # A non-outer explode or a filter on the ids alone would make Spark tokenize twice.
    return (
        tokenized.selectExpr("*", f"length(ids) DIV {bytes_per_id} AS doc_tokens")
        .selectExpr("*", f"explode_outer(sequence(0L, doc_tokens, {window})) AS start")
        .selectExpr(
            "doc_id",
            "doc_tokens",
            "start",
            f"least(doc_tokens - start, {window}) AS length",
            f"substring(ids, int(start * {bytes_per_id} + 1), {window * bytes_per_id}) AS ids",
        )
        .where("length > 0")
    )


def _assign_sequences(
    batches: Iterable[pa.RecordBatch], window: int, n_pools: int
) -> Iterator[pa.RecordBatch]:
    current_pool, windows = None, None
    for batch in batches:
        sequence_ids, offsets = [], []
        for pool, length in zip(batch["pool"].to_pylist(), batch["length"].to_pylist()):
            if pool != current_pool:
                current_pool, windows = pool, OpenWindows(window)
            window_id, offset = windows.place(length)
            sequence_ids.append(window_id * n_pools + pool)
            offsets.append(offset)
        yield (
            batch.drop_columns("pool")
            .append_column("sequence_id", pa.array(sequence_ids, pa.int64()))
            .append_column("offset", pa.array(offsets, pa.int64()))
        )
