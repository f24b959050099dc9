"""Token id caching, so that each distinct word in a batch is tokenized only once.

Token ids are stored as binary values of packed little-endian unsigned 32-bit integers.
"""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from kithlex.llm.arrays import Ragged, search_sorted_keys
from kithlex.llm.words import hash_ranges
from kithlex.storage import files

ID_TYPE = np.dtype("<u4")

# Bytes of text per batch. A task needs about 20 times this much memory to process one.
BATCH_BYTES = 5 << 18

MAX_TOKENIZER_BYTES = 64 << 20


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON file to the executors.

    Relative paths are resolved against `TOKENIZER_DIR`; a URI may use any Spark file system.
    """
    if "://" not in path:
        path = "file://" + os.path.abspath(
            os.path.join(os.environ.get("TOKENIZER_DIR", ""), path)
        )
    if files.size(spark, path) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file")
    return spark.sparkContext.broadcast(files.read_bytes(spark, path).decode())


class WordCache:
    """Token id cache for the first `max_bytes` of distinct words, which include the common ones.

    Lookups binary search on the word's hash, then verify the match byte by byte.
    """

    def __init__(
        self, encode_words: Callable[[pa.Array], Ragged], max_bytes: int = 1 << 22
    ):
        self._encode_words = encode_words
        self._room = max_bytes
        self._words = self._ids = pa.array([], pa.binary())
        self._hashes = np.empty(0, np.uint64)
        self._rows = np.empty(0, np.int32)

    def encode(self, texts: Ragged, word_starts: np.ndarray) -> Ragged:
        """Return each text's token ids, given a mask of the bytes that start a word."""
        word_offsets = np.append(np.flatnonzero(word_starts), len(word_starts))
        words = Ragged(texts.values, word_offsets).to_arrow().dictionary_encode()
        ids_by_word = Ragged.from_arrow(
            self._ids_of(words.dictionary).take(words.indices), ID_TYPE
        )
        return Ragged(
            ids_by_word.values,
            ids_by_word.offsets[np.searchsorted(word_offsets, texts.offsets)],
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        word_bytes = Ragged.from_arrow(distinct_words)
        hashes = hash_ranges(
            word_bytes.values, word_bytes.offsets[:-1], word_bytes.lengths
        )
        # Search in sorted order to keep the index in the CPU cache.
        order = np.argsort(hashes)
        positions, found = search_sorted_keys(self._hashes, hashes[order])
        hits = order[found]
        cache_rows = self._rows[positions[found]]
        exact_matches = np.flatnonzero(
            pc.equal(self._words.take(cache_rows), distinct_words.take(hits))
        )
        hits = hits[exact_matches]
        ids = self._ids.take(cache_rows[exact_matches])
        misses = np.delete(np.arange(len(distinct_words)), hits)
        if len(misses):
            new_words = distinct_words.take(misses)
            new_ids = self._encode_words(new_words).to_arrow()
            self._remember(new_words, new_ids, hashes[misses])
            ids = pa.concat_arrays([ids, new_ids])
        return ids.take(np.argsort(np.append(hits, misses)))

    def _remember(self, words: pa.Array, ids: pa.Array, hashes: np.ndarray) -> None:
        end_offsets = Ragged.from_arrow(words).offsets[1:]
        if n_to_cache := np.searchsorted(end_offsets, self._room, "right"):
            order = np.argsort(hashes[:n_to_cache])
            positions = np.searchsorted(self._hashes, hashes[order])
            self._hashes = np.insert(self._hashes, positions, hashes[order])
            self._rows = np.insert(self._rows, positions, len(self._words) + order)
            self._words = pa.concat_arrays([self._words, words[:n_to_cache]])
            self._ids = pa.concat_arrays([self._ids, ids[:n_to_cache]])
            self._room -= end_offsets[n_to_cache - 1]
