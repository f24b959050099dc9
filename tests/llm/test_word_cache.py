"""Tests that the word cache returns the same token IDs as an uncached encoder."""

import numpy as np
import pyarrow as pa
import pytest

from kithlex.llm import word_cache
from kithlex.llm.arrays import Ragged
from kithlex.llm.word_cache import ID_TYPE, WordCache
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

BATCHES = [
    [None, ""],
    EDGE_CASE_TEXTS,
    *([generate_text(seed, 300), "x" * 3000] for seed in range(5)),
]


def check_cache_and_get_misses(max_bytes):
    """Assert that texts round-trip through a cached byte encoder and return the cache misses."""
    misses = []

    def encode_as_bytes(words):
        misses.extend(words.to_pylist())
        word_bytes = Ragged.from_arrow(words)
        return Ragged(word_bytes.values.astype(ID_TYPE), word_bytes.offsets)

    cache = WordCache(encode_as_bytes, max_bytes)
    for batch in BATCHES:
        texts = Ragged.from_arrow(pa.array(batch, pa.string()))
        token_ids = cache.encode(texts, (texts.values == 0x20) | (texts.places() == 0))
        assert [bytes(row.tolist()).decode() for row in token_ids] == [
            text or "" for text in batch
        ]
    return misses


def test_words_that_fit_in_cache_are_encoded_once():
    misses = check_cache_and_get_misses(1 << 20)
    assert len(misses) == len(set(misses))


def test_full_cache_still_serves_cached_words():
    assert (
        len(check_cache_and_get_misses(1 << 20))
        < len(check_cache_and_get_misses(500))
        < len(check_cache_and_get_misses(0))
    )


def test_hash_collisions_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(
        word_cache,
        "hash_ranges",
        lambda data, starts, lengths: lengths.astype(np.uint64),
    )
    check_cache_and_get_misses(1 << 20)
