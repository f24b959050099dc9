"""NumPy utilities for batches of variable-length rows."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Odd multipliers with well-distributed bits: the golden ratio and the two SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Ragged:
    """A ragged array in a flat buffer: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array | pa.ChunkedArray, dtype=np.uint8) -> "Ragged":
        """Read the bytes of a string or binary column as `dtype`. Nulls become empty rows."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Split `values` into consecutive rows of the given lengths."""
        return cls(values, lengths_to_offsets(lengths))

    def to_arrow(self) -> pa.BinaryArray:
        """Convert to an Arrow array with one binary value per row."""
        offsets = pa.array(self.offsets * self.values.itemsize).cast(pa.int32())
        data = pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8))
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets.buffers()[1], data]
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return positions_within_rows(self.lengths)

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum `terms` by row, given one term per value."""
        totals = np.zeros(len(self), np.int64 if terms.dtype == bool else terms.dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            terms, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving all rows."""
        return Ragged.from_lengths(self.values[mask], self.sums(mask))

    def stretch(self, start: int, length: int) -> "Ragged":
        """Slice the flat buffer to `length` values from `start`, preserving all rows."""
        return Ragged(
            self.values[start : start + length], (self.offsets - start).clip(0, length)
        )

    def fits(self, width: int) -> np.ndarray:
        """Return a mask of the start positions whose window of `width` values stays in one row."""
        tail_lengths = np.minimum(self.lengths, width - 1)
        in_bounds = np.ones(len(self.values), bool)
        in_bounds[spans(self.offsets[1:] - tail_lengths, tail_lengths)] = False
        return in_bounds


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spans(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def positions_within_rows(lengths: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its row, given the row lengths."""
    return spans(0, lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any column changes value."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def runs(start_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(start_mask)
    return starts, np.diff(starts, append=len(start_mask))


def tally(
    keys: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order, and the count or total weight of each."""
    if weights is None:
        keys = np.sort(keys)
        starts, counts = runs(run_start_mask(keys))
        return keys[starts], counts
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(run_start_mask(keys))
    return keys[starts], np.add.reduceat(weights[order], starts, dtype=np.int64)


def search_sorted_keys(
    sorted_keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search for each query key, returning its insertion index and whether it was found."""
    indices = np.searchsorted(sorted_keys, queries)
    if not len(sorted_keys):
        return indices, np.zeros(indices.shape, bool)
    return indices, sorted_keys[np.minimum(indices, len(sorted_keys) - 1)] == queries


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection with full avalanche, to uint64 keys."""
    keys = keys ^ (keys >> 30)
    keys *= _MIX_MULTIPLIER_1
    keys ^= keys >> 27
    keys *= _MIX_MULTIPLIER_2
    keys ^= keys >> 31
    return keys


def hash_to_bucket(hashes: np.ndarray, n_buckets: int | np.ndarray) -> np.ndarray:
    """Map 64-bit hashes uniformly to buckets, preserving order. Requires `n_buckets < 2**32`."""
    return ((hashes >> 32) * np.asarray(n_buckets, np.uint64) >> 32).view(np.int64)


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read the eight bytes starting at each position as a uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def reduce_windows(
    values: np.ndarray, current_width: int, width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from `current_width` to `width` by repeated doubling.

    The two windows passed to `combine` may overlap. Results are undefined for windows that extend
    past the end.
    """
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.concatenate(
            [combine(values[:-step], values[step:]), values[-step:]]
        )
        current_width += step
    return values


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return a rolling 64-bit hash of the `width` bytes starting at each position."""
    base_width = min(width, 8)
    base_hashes = mix64((sliding_uint64(data) << (64 - 8 * base_width)) + GOLDEN_GAMMA)
    return reduce_windows(
        base_hashes, base_width, width, lambda a, b: (a ^ (a >> 29)) * GOLDEN_GAMMA + b
    )
