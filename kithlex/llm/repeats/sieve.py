"""Prefilter text to the regions that may contain duplicates, so only those need sorting.

A window is a substring of `width` bytes. Its anchor (minimizer) is the minimum hash over its
n-grams, where n is a third of `width`. Equal windows have equal anchors, so a window whose anchor
occurs once in the corpus is unique. Consecutive windows usually share an anchor and are grouped
into one segment.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlex.llm import documents
from kithlex.llm.arrays import (
    Ragged,
    run_start_mask,
    reduce_windows,
    runs,
    spans,
    window_hashes,
)
from kithlex.llm.tasks import (
    SLICE_BYTES,
    map_partitions,
    rebatch,
    materialize,
    materialize_result,
)
from kithlex.operators.skew import HotKeys

# Documents of any length are processed in overlapping chunks of up to this many windows.
WINDOWS_PER_CHUNK = 1 << 16

# `weight` is the anchor's occurrence count within the segment; `total` is its corpus-wide count.
SEGMENT_DTYPE = np.dtype(
    [("anchor", "<i8"), ("total", "<i8"), ("weight", "<i4"), ("n_windows", "<i4")]
)

_CHUNK_KEY = [*documents.ROW_KEY, "base"]
_KEY_SCHEMA = "key_id long, key_hash long"
_SEGMENT_SCHEMA = (
    f"{_KEY_SCHEMA}, base int, first int, n_windows int, anchor long, weight int"
)
_REGION_SCHEMA = (
    f"{_KEY_SCHEMA}, start long, bytes binary, stretches binary, lead long, total long"
)


def find_candidate_regions(docs: DataFrame, width: int) -> tuple[DataFrame, int]:
    """Return candidate regions covering all repeated windows, and their total window count.

    Each region has its source row key, `start` offset, `bytes` and packed segments (`stretches`).
    It also has a `lead` anchor, which its duplicates are likely to share, and that anchor's `total`.
    """
    chunks = _split_into_chunks(docs, width)
    candidates, metrics = materialize_result(
        docs.sparkSession,
        lambda: _find_candidate_segments(chunks, width),
        n_windows=F.sum("n_windows"),
    )
    regions = map_partitions(
        chunks.join(candidates, _CHUNK_KEY),
        partial(_extract_regions, width=width),
        _REGION_SCHEMA,
    )
    return regions, metrics["n_windows"] or 0


def _find_candidate_segments(chunks: DataFrame, width: int) -> DataFrame:
    """Collect each chunk's segments with repeated anchors, in order, and sum their `n_windows`."""
    segments, _ = materialize(
        map_partitions(chunks, partial(_compute_segments, width=width), _SEGMENT_SCHEMA)
    )
    anchor_counts = segments.groupBy("anchor").agg(F.sum("weight").alias("total"))
    repeated_anchors, _ = materialize(anchor_counts.where("total > 1"))
    return (
        HotKeys.find(repeated_anchors, ["anchor"], load="total")
        .join(segments, repeated_anchors, ["anchor"])
        .groupBy(_CHUNK_KEY)
        .agg(
            F.sort_array(F.collect_set(F.struct("first", *SEGMENT_DTYPE.names))).alias(
                "stretches"
            ),
            F.sum("n_windows").alias("n_windows"),
        )
    )


def _split_into_chunks(docs: DataFrame, width: int) -> DataFrame:
    chunk_offsets = F.sequence(
        F.lit(0), F.length("bytes") - width, F.lit(WINDOWS_PER_CHUNK)
    )
    chunk = F.substring("bytes", F.col("base") + 1, WINDOWS_PER_CHUNK + width - 1)
    return (
        docs.select(
            *documents.row_key(), documents.text().cast("binary").alias("bytes")
        )
        .where(F.length("bytes") >= width)
        .withColumn("base", F.explode(chunk_offsets))
        .select(*_CHUNK_KEY, chunk.alias("bytes"))
    )


def _compute_segments(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    ngram_size = max(width // 3, 1)
    for batch in rebatch(batches, "bytes", SLICE_BYTES // 4):
        chunks = Ragged.from_arrow(batch["bytes"])
        hashes = window_hashes(chunks.values, ngram_size)
        is_window = chunks.fits(width)
        packed = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        anchor_positions = reduce_windows(
            packed, 1, width - ngram_size + 1, np.minimum
        ).astype(np.uint32)
        starts, lengths = runs(run_start_mask(anchor_positions, is_window))
        starts, lengths = starts[is_window[starts]], lengths[is_window[starts]]
        anchors = hashes[anchor_positions[starts]].view(np.int64)
        chunk_indices = np.searchsorted(chunks.offsets, starts, "right") - 1
        # Collapse consecutive occurrences of the same anchor, which are common in periodic text.
        segment_starts, weights = runs(run_start_mask(anchors, chunk_indices))
        chunk_indices = chunk_indices[segment_starts]
        yield pa.record_batch(
            {
                **{name: batch[name].take(chunk_indices) for name in _CHUNK_KEY},
                "first": (
                    starts[segment_starts] - chunks.offsets[chunk_indices]
                ).astype(np.int32),
                "n_windows": np.add.reduceat(lengths, segment_starts).astype(np.int32),
                "anchor": anchors[segment_starts],
                "weight": weights.astype(np.int32),
            }
        )


def _extract_regions(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "bytes", 4 * SLICE_BYTES):
        chunks = Ragged.from_arrow(batch["bytes"])
        flattened = batch["stretches"].flatten()
        segments = np.rec.fromarrays(
            [flattened.field(name) for name in SEGMENT_DTYPE.names], SEGMENT_DTYPE
        )
        chunk_indices = np.repeat(
            np.arange(len(batch)), batch["stretches"].value_lengths()
        )
        offsets = flattened.field("first").to_numpy().astype(np.int64)
        follows_gap = offsets != np.roll(offsets + segments["n_windows"], 1)
        region_starts, segment_counts = runs(
            run_start_mask(chunk_indices) | follows_gap
        )
        region_segments = Ragged.from_lengths(np.asarray(segments), segment_counts)
        # A chunk made up mostly of candidate windows is a near duplicate, so co-locate its regions.
        is_near_duplicate = 2 * batch["n_windows"].to_numpy() > chunks.lengths
        lead_segments = _argmin_anchor_by_group(
            segments,
            run_start_mask(chunk_indices)
            | (follows_gap & ~is_near_duplicate[chunk_indices]),
        )[region_starts]
        chunk_indices, offsets = chunk_indices[region_starts], offsets[region_starts]
        sizes = region_segments.sums(segments["n_windows"]) + width - 1
        content = chunks.values[spans(chunks.offsets[chunk_indices] + offsets, sizes)]
        yield pa.record_batch(
            {
                **{name: batch[name].take(chunk_indices) for name in documents.ROW_KEY},
                "start": batch["base"].to_numpy()[chunk_indices] + offsets,
                "bytes": Ragged.from_lengths(content, sizes).to_arrow(),
                "stretches": region_segments.to_arrow(),
                "lead": lead_segments["anchor"],
                "total": lead_segments["total"],
            }
        )


def _argmin_anchor_by_group(
    segments: np.ndarray, group_starts: np.ndarray
) -> np.ndarray:
    """For each segment, return the segment with the minimum anchor in its group."""
    group_ids = np.cumsum(group_starts) - 1
    return segments[
        np.lexsort((segments["anchor"], group_ids))[group_starts][group_ids]
    ]
