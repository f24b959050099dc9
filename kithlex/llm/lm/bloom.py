"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

Each count is quantised to a level on a logarithmic scale, and its key is inserted once per level
up to that one. A lookup probes successive levels until the first miss. Levels are never
underestimated, and each level of overestimation requires a separate false positive.
"""

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np

from kithlex.llm.arrays import GOLDEN_GAMMA, mix64, hash_to_bucket

LOG_BASE = 1.5

# An entry sets four bits in each of two words. The false positive rate is about 1 in 200.
BITS_PER_ENTRY = 12
_WORDS_PER_ENTRY = 2

# Minimum count per level (starting at level 1) and estimated count per level (starting at level 0).
_LEVEL_MIN_COUNTS = np.array(
    list(accumulate(range(100), lambda n, _: math.ceil(n * LOG_BASE), initial=1))
)
LEVEL_COUNT_ESTIMATES = np.concatenate(
    [[0], np.sqrt(_LEVEL_MIN_COUNTS[:-1] * (_LEVEL_MIN_COUNTS[1:] - 1.0))]
)

_ONE_BIT_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_TWO_BIT_MASKS = (_ONE_BIT_MASKS[:, None] | _ONE_BIT_MASKS).ravel()
_SALTS = (
    np.arange(1, 2 * len(_LEVEL_MIN_COUNTS) + 1, dtype=np.uint64).reshape(
        -1, _WORDS_PER_ENTRY
    )
    * GOLDEN_GAMMA
)


def quantise(counts: np.ndarray) -> np.ndarray:
    """Map counts to levels: 0 for a zero count, increasing by one per factor of `LOG_BASE`."""
    return np.searchsorted(_LEVEL_MIN_COUNTS, counts, "right")


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter sized for the given counts and return it as an array of 64-bit words."""
    levels = quantise(counts)
    words = np.zeros(int(levels.sum()) * BITS_PER_ENTRY // 64 + 8, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        for word_indices, masks in _iter_probes(keys, level, len(words)):
            np.bitwise_or.at(words, word_indices, masks)
    return words


def read(
    words: np.ndarray, keys: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Look up each key's level. The filter for `keys[i]` spans `sizes[i]` words from `offsets[i]`."""
    levels = np.zeros(len(keys), np.uint8)
    active = np.arange(len(keys))
    for level in range(1, len(LEVEL_COUNT_ESTIMATES)):
        present = np.ones(len(active), bool)
        for word_indices, masks in _iter_probes(keys[active], level, sizes[active]):
            present &= words[offsets[active] + word_indices] & masks == masks
        active = active[present]
        if not len(active):
            break
        levels[active] = level
    return levels


def _iter_probes(
    keys: np.ndarray, level: int, sizes
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for salt in _SALTS[level]:
        hashes = mix64(keys + salt)
        bits = hashes.view(np.int64)
        yield hash_to_bucket(hashes, sizes), _TWO_BIT_MASKS[
            bits & 0xFFF
        ] | _TWO_BIT_MASKS[bits >> 12 & 0xFFF]
