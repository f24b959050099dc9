"""64-bit hashing of words and word shingles.

Words are delimited by ASCII whitespace, and only ASCII letters are lowercased.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from kithlex.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    run_start_mask,
    mix64,
    sliding_uint64,
)
from kithlex.llm.tasks import slice_by_bytes

# Words longer than this many bytes are rare and are hashed individually.
_LONG_WORD = 48


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x04)


def word_hashes(texts: pa.Array | pa.ChunkedArray) -> Ragged:
    """Return each text's word hashes in order. A null text produces an empty row."""
    return _concat_ragged(
        [_word_hashes(texts[row_slice]) for row_slice in slice_by_bytes(texts)]
    )


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> Ragged:
    """Return the distinct hashes of each text's `width`-word shingles, in ascending order.

    A text with fewer than `width` words forms a single shingle; a text without words has none.
    """
    return _concat_ragged(
        [
            _shingle_sets(_word_hashes(texts[row_slice]), width)
            for row_slice in slice_by_bytes(texts)
        ]
    )


def _concat_ragged(parts: list[Ragged]) -> Ragged:
    return Ragged.from_lengths(
        np.concatenate([part.values for part in parts]),
        np.concatenate([part.lengths for part in parts]),
    )


def _word_hashes(texts: pa.Array | pa.ChunkedArray) -> Ragged:
    lowercased = Ragged.from_arrow(pc.ascii_lower(texts))
    data = np.insert(lowercased.values, lowercased.offsets, 0x20)
    is_space = is_whitespace(data)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    text_starts = lowercased.offsets + np.arange(len(lowercased.offsets))
    return Ragged(
        hash_ranges(data, starts, lengths), np.searchsorted(starts, text_starts)
    )


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each byte range. Ranges must be non-empty."""
    blocks = sliding_uint64(data)

    def update_hash(
        state: np.ndarray, positions: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        unused_bits = (64 - 8 * np.minimum(remaining_bytes, 8)).view(np.uint64)
        return mix64(state ^ (blocks[positions] << unused_bits))

    hashes = update_hash(lengths.view(np.uint64) * GOLDEN_GAMMA, starts, lengths)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD, 8):
        hashes[pending] = update_hash(
            hashes[pending], starts[pending] + offset, lengths[pending] - offset
        )
        pending = pending[lengths[pending] > offset + 8]
    for idx in pending:
        hashes[idx] = xxhash.xxh3_64_intdigest(
            data[starts[idx] : starts[idx] + lengths[idx]]
        )
    return hashes


def _shingle_sets(words: Ragged, width: int) -> Ragged:
    pad_lengths = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
    hashes = padded.copy()
    for step in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes[:-step] += padded[step:]
    shingles = Ragged.from_lengths(mix64(hashes), words.lengths + pad_lengths)
    shingles = shingles.where(shingles.fits(width))
    for row in shingles:
        row.sort()
    return shingles.where(run_start_mask(shingles.values, shingles.owners()))
