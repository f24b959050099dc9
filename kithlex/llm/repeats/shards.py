"""Find duplicates within each shard and emit candidate windows for the cross-shard merge."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlex.llm.arrays import Ragged, run_start_mask, runs
from kithlex.llm.documents import ROW_KEY
from kithlex.llm.repeats import merging
from kithlex.llm.repeats.sieve import SEGMENT_DTYPE
from kithlex.llm.repeats.suffix_array import common_prefix_lengths, suffix_array
from kithlex.llm.tasks import map_partitions, rebatch
from kithlex.operators.skew import spread

# Copies of a region are salted into groups of about this size. Each group goes to a single task.
_COPIES_PER_GROUP = 64


def search_shards(
    regions: DataFrame, width: int, shard_bytes: int, n_ranges: int
) -> DataFrame:
    """Search each shard for duplicate windows.

    Each output row is a repeated span (`merging.SPAN_SCHEMA`) or a run (`merging.RUN_SCHEMA`).
    """
    salt = F.pmod("key_hash", F.ceil(F.col("total") / _COPIES_PER_GROUP))
    sorted_regions = spread(regions, "lead", salt).sortWithinPartitions("lead")
    search = partial(_search, width=width, shard_bytes=shard_bytes, n_ranges=n_ranges)
    return map_partitions(
        sorted_regions, search, f"{merging.SPAN_SCHEMA}, {merging.RUN_SCHEMA}"
    )


def _search(
    batches: Iterable[pa.RecordBatch], width: int, shard_bytes: int, n_ranges: int
) -> Iterator[pa.RecordBatch]:
    for regions in rebatch(batches, "bytes", shard_bytes):
        shard = Shard(regions, width)
        results = [shard.repeated_spans(), shard.windows_to_merge(n_ranges)]
        yield from pa.concat_tables(results, promote_options="default").to_batches()


class Shard:
    """Concatenated regions whose identical windows are grouped using a suffix array."""

    def __init__(self, regions: pa.RecordBatch, width: int):
        self._regions, self._width = regions, width
        self._text = Ragged.from_arrow(regions["bytes"])
        self._whole = self._text.fits(width)
        order = suffix_array(self._text.values, width)
        group_ids = np.cumsum(
            common_prefix_lengths(self._text.values, order, width) < width
        )
        # Exclude windows that would cross a region boundary.
        is_window = self._whole[order]
        window_starts = order[is_window]
        group_starts, group_sizes = runs(run_start_mask(group_ids[is_window]))
        self._distinct = window_starts[group_starts]
        self._repeated = np.zeros(len(order), bool)
        self._repeated[window_starts] = np.repeat(group_sizes > 1, group_sizes)

    def repeated_spans(self) -> pa.Table:
        """Return the byte spans covered by windows that occur more than once in this shard."""
        starts, lengths = runs(run_start_mask(self._repeated, self._text.owners()))
        starts, lengths = (
            starts[self._repeated[starts]],
            lengths[self._repeated[starts]],
        )
        origins = self._origins(starts)
        return pa.table(
            {**origins, "stop": origins["start"] + lengths + self._width - 1}
        )

    def windows_to_merge(self, n_ranges: int) -> pa.Table:
        """Return sorted runs of the distinct windows whose anchor also occurs in another shard."""
        segments = Ragged.from_arrow(self._regions["stretches"], SEGMENT_DTYPE).values
        _, anchor_ids = np.unique(segments["anchor"], return_inverse=True)
        in_other_shards = (
            np.bincount(anchor_ids, segments["weight"])[anchor_ids] < segments["total"]
        )
        needs_merge = np.zeros(len(self._whole), bool)
        needs_merge[self._whole] = np.repeat(in_other_shards, segments["n_windows"])
        positions = self._distinct[needs_merge[self._distinct]]
        windows = merging.build_window_records(
            self._text.values.tobytes(), positions, self._width
        )
        is_locally_unique = ~self._repeated[positions]
        for name, values in self._origins(positions[is_locally_unique]).items():
            windows[name][is_locally_unique] = values
        return merging.sorted_runs(windows, n_ranges)

    def _origins(self, positions: np.ndarray) -> dict[str, np.ndarray]:
        """Map each shard position to its source row key and byte offset."""
        region_indices = np.searchsorted(self._text.offsets, positions, "right") - 1
        origins = {
            name: self._regions[name].to_numpy()[region_indices]
            for name in [*ROW_KEY, "start"]
        }
        origins["start"] += positions - self._text.offsets[region_indices]
        return origins
