"""Document fingerprinting with context-triggered piecewise hashing (Kornblum, 2006).

A text is split into chunks wherever a rolling hash of a few bytes hits a trigger, which happens
about once per block. Each chunk adds one character to a signature. An edit changes only the
characters of the affected chunks, so the edit distance between two signatures estimates how much
content their texts share.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from kithlex.llm.arrays import Ragged, mix64, window_hashes
from kithlex.llm.tasks import make_sliced_udf

WINDOW = 7
MIN_BLOCK = 3

# A text with a small vocabulary has too few distinct short windows to hit a rare trigger, so
# blocks of this size or larger use a window that spans several words.
WIDE_BLOCK = 192
WIDE_WINDOW = 28

# The block size is doubled until the text has at most this many blocks.
MAX_BLOCKS = 64

# Number of bytes hashed at a time, regardless of text length.
_STRETCH_BYTES = 1 << 18

_BLOCK_SIZES = MIN_BLOCK << np.arange(32)
_BASE64 = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
_ALPHABET = np.frombuffer(_BASE64.encode(), np.uint8)


def fingerprint(text: Column) -> Column:
    """Return `size:signature:signature`, computed at the text's block size and twice that size.

    Both signatures cover the whole text and have at most 257 characters. Identical texts have
    identical fingerprints; null or empty text yields `3::`. No shuffle is required.
    """
    return make_sliced_udf(_compute_fingerprints, "string")(text)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the normalized edit similarity of two fingerprints, from 0 to 1.

    Signatures are compared at the smallest common block size. If there is none, the text lengths
    differ by more than a factor of two and the similarity is 0. It is null if either input is null.
    """
    (left_size, left_fine, left_coarse), (right_size, right_fine, right_coarse) = (
        _parts(left),
        _parts(right),
    )
    return (
        F.when(left == right, 1.0)
        .when(left_size == right_size, _edit_similarity(left_fine, right_fine))
        .when(left_size == 2 * right_size, _edit_similarity(left_fine, right_coarse))
        .when(2 * left_size == right_size, _edit_similarity(left_coarse, right_fine))
        .when(left != right, 0.0)
    )


def _parts(column: Column) -> tuple[Column, Column, Column]:
    size, fine, coarse = (
        F.split_part(column, F.lit(":"), F.lit(index)) for index in (1, 2, 3)
    )
    return size.try_cast("long"), fine, coarse


def _edit_similarity(left: Column, right: Column) -> Column:
    return 1 - F.levenshtein(left, right) / F.greatest(
        F.length(left), F.length(right), F.lit(1)
    )


def _compute_fingerprints(column: pa.Array) -> pa.Array:
    texts = Ragged.from_arrow(column)
    block_sizes = _BLOCK_SIZES[
        np.searchsorted(_BLOCK_SIZES * MAX_BLOCKS, texts.lengths)
    ]
    chunkers = [
        _Chunker(texts.offsets, block_sizes),
        _Chunker(texts.offsets, 2 * block_sizes),
    ]
    for start in range(0, len(texts.values), _STRETCH_BYTES):
        narrow, wide = _rolling_hashes(
            texts.stretch(start, _STRETCH_BYTES + WIDE_WINDOW - 1)
        )
        for chunker in chunkers:
            chunker.add(start, narrow[:_STRETCH_BYTES], wide[:_STRETCH_BYTES])
    parts = [pa.array(block_sizes), *(chunker.signatures() for chunker in chunkers)]
    return pc.binary_join_element_wise(*(part.cast(pa.string()) for part in parts), ":")


def _rolling_hashes(texts: Ragged) -> list[np.ndarray]:
    """Return the hashes of the narrow and wide windows starting at each byte."""
    # Pad each text so its last windows do not overlap the next text.
    padded = np.insert(texts.values, np.repeat(texts.offsets[1:], WIDE_WINDOW - 1), 0)
    in_bounds = Ragged.from_lengths(padded, texts.lengths + WIDE_WINDOW - 1).fits(
        WIDE_WINDOW
    )
    return [window_hashes(padded, width)[in_bounds] for width in (WINDOW, WIDE_WINDOW)]


class _Chunker:
    """Streaming content-defined chunker for concatenated texts, each with its own block size.

    Each chunk is stored as its end offset and the cumulative sum of all hashes up to that offset.
    """

    def __init__(self, offsets: np.ndarray, block_sizes: np.ndarray):
        self._offsets, self._sizes = offsets, block_sizes
        self._limits = np.iinfo(np.uint64).max // block_sizes.astype(np.uint64)
        self._free_from, self._total = 0, np.uint64(0)
        self._ends = [np.zeros(1, np.int64)]
        self._totals = [np.zeros(1, np.uint64)]

    def add(
        self, start: int, narrow_hashes: np.ndarray, wide_hashes: np.ndarray
    ) -> None:
        stop = start + len(narrow_hashes)
        lengths = np.diff(self._offsets.clip(start, stop))
        hashes = np.where(
            np.repeat(self._sizes >= WIDE_BLOCK, lengths), wide_hashes, narrow_hashes
        )
        triggers = start + np.flatnonzero(hashes <= np.repeat(self._limits, lengths))
        text_ends = self._offsets[(start < self._offsets) & (self._offsets <= stop)]
        chunk_ends = np.union1d(self._spaced(triggers) + 1, text_ends)
        prefix_sums = np.cumsum(hashes) + self._total
        self._ends.append(chunk_ends)
        self._totals.append(prefix_sums[chunk_ends - start - 1])
        self._total = prefix_sums[-1]

    def _spaced(self, triggers: np.ndarray) -> np.ndarray:
        """Filter each text's triggers so that they are at least a quarter block apart.

        This bounds the signature length of a periodic text while still chunking all of it.
        """
        rows = np.searchsorted(self._offsets, triggers, "right") - 1
        next_allowed = np.minimum(
            triggers + (self._sizes[rows] + 3) // 4, self._offsets[rows + 1]
        )
        next_indices = np.searchsorted(triggers, next_allowed).tolist()
        selected = []
        index = int(np.searchsorted(triggers, self._free_from))
        while index < len(next_indices):
            selected.append(index)
            index = next_indices[index]
        if selected:
            self._free_from = next_allowed[selected[-1]]
        return triggers[selected]

    def signatures(self) -> pa.Array:
        characters = _ALPHABET[mix64(np.diff(np.concatenate(self._totals))) >> 58]
        signature_offsets = np.searchsorted(np.concatenate(self._ends), self._offsets)
        return Ragged(characters, signature_offsets).to_arrow()
