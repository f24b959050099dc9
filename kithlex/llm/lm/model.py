"""Build a language model from corpus n-gram counts, partitioned into pages by hash range."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlex.llm import documents, exchange
from kithlex.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    search_sorted_keys,
    mix64,
    lengths_to_offsets,
    hash_to_bucket,
    tally,
)
from kithlex.llm.lm import bloom
from kithlex.llm.tasks import map_groups, map_partitions, rebatch, materialize
from kithlex.llm.words import word_hashes
from kithlex.storage import files

# End-of-text token, also used as the context for a text's first word.
END_TOKEN = np.uint64(0)

# Approximate amount of training text per page. Small corpora still get `MIN_PAGES`.
TEXT_BYTES_PER_PAGE = 4 << 20
MIN_PAGES = 32

_COUNTING_BATCH_BYTES = 9 << 20
_PAGE_SCHEMA = (
    "range int, bits binary, words binary, counts binary,"
    " n_blocks long, n_words long, n_tokens long"
)


@dataclass(frozen=True)
class ModelPages:
    """In-memory model pages for one or all hash ranges."""

    filters: Ragged
    words: np.ndarray
    counts: np.ndarray

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's Bloom filter level and, for unigrams, its exact count."""
        page_ids = hash_to_bucket(keys, len(self.filters))
        offsets = self.filters.offsets[page_ids]
        sizes = self.filters.lengths[page_ids]
        indices, in_vocab = search_sorted_keys(self.words, keys)
        counts = np.zeros(len(keys), np.int64)
        counts[in_vocab] = self.counts[indices[in_vocab]]
        return bloom.read(self.filters.values, keys, offsets, sizes), counts


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model stored in `pages`, with one row per non-empty hash `range`.

    Each row holds the Bloom filter `bits` for n-grams of all orders, and the sorted `words` with
    their exact `counts` for the unigram baseline.
    """

    pages: DataFrame
    n_pages: int
    order: int
    n_tokens: int
    n_words: int
    n_bytes: int

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model saved to `path` by `write`. Pages are read lazily at scoring time."""
        metadata = files.read_record(spark, f"{path}/model.json")
        return cls(spark.read.schema(_PAGE_SCHEMA).parquet(f"{path}/pages"), **metadata)

    def write(self, path: str) -> None:
        """Save the model to a new directory. Unsaved models are lost when the application exits."""
        metadata = {
            name: value for name, value in vars(self).items() if name != "pages"
        }
        self.pages.write.parquet(f"{path}/pages")
        files.write_record(self.pages.sparkSession, f"{path}/model.json", metadata)

    def load(self) -> ModelPages:
        """Collect all pages to the driver one partition at a time, using `n_bytes` of memory."""
        n_blocks = np.ones(self.n_pages, np.int64)
        n_words = np.zeros(self.n_pages, np.int64)
        for page, *sizes in self.pages.select(
            "range", "n_blocks", "n_words"
        ).toLocalIterator():
            n_blocks[page], n_words[page] = sizes
        filters = Ragged.from_lengths(np.zeros(n_blocks.sum(), np.uint64), n_blocks)
        counts = np.zeros(self.n_words, np.min_scalar_type(self.n_tokens))
        words = np.zeros(self.n_words, np.uint64)
        word_offsets = lengths_to_offsets(n_words)
        for row in self.pages.toLocalIterator():
            page = slice(row["range"], row["range"] + 2)
            filters.values[slice(*filters.offsets[page])] = np.frombuffer(
                row["bits"], np.uint64
            )
            words[slice(*word_offsets[page])] = np.frombuffer(row["words"], np.uint64)
            counts[slice(*word_offsets[page])] = np.frombuffer(row["counts"], np.int64)
        return ModelPages(filters, words, counts)


def fit(docs: DataFrame, order: int = 2) -> LanguageModel:
    """Train a model by counting all n-grams of up to `order` tokens in `text`, without pruning.

    Each text is tokenized into words plus an end token; null text is treated as empty. Rows are
    not deduplicated. A model trained on no rows assigns every token the same probability.
    """
    if order < 1:
        raise ValueError("order must be positive")
    n_pages = max(
        documents.total_bytes(docs) * max(order - 1, 1) // TEXT_BYTES_PER_PAGE + 1,
        MIN_PAGES,
    )
    runs = map_partitions(
        docs.select(documents.text()),
        partial(_count, order=order, n_pages=n_pages),
        "range int, keys binary, counts binary, single boolean",
    )
    pages, metrics = materialize(
        map_groups(runs, "range", _build_page, _PAGE_SCHEMA),
        n_tokens=F.sum("n_tokens"),
        n_words=F.sum("n_words"),
        n_bytes=F.sum(8 * F.col("n_blocks") + 16 * F.col("n_words")),
    )
    return LanguageModel(
        pages, n_pages, order, **{name: n or 0 for name, n in metrics.items()}
    )


def ngrams(
    texts: pa.Array | pa.ChunkedArray, order: int
) -> tuple[Ragged, list[np.ndarray]]:
    """Return each text's tokens and, for each order, the hash of the n-gram ending at each token.

    Each text starts and ends with `END_TOKEN`. An n-gram hash is only meaningful where
    `valid_ngram_mask` is true.
    """
    words = word_hashes(texts)
    padded = np.insert(words.values, np.repeat(words.offsets, 2)[1:-1], END_TOKEN)
    keys = [padded]
    for _ in range(1, order):
        keys.append(
            mix64((np.roll(keys[-1], 1) + np.uint64(1)) * GOLDEN_GAMMA + padded)
        )
    return Ragged.from_lengths(padded, words.lengths + 2), keys


def valid_ngram_mask(positions: np.ndarray, order: int) -> np.ndarray:
    """Flag positions with `order - 1` tokens of context, excluding the leading `END_TOKEN`."""
    return positions >= max(order - 1, 1)


def _count(
    batches: Iterable[pa.RecordBatch], order: int, n_pages: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "text", _COUNTING_BATCH_BYTES):
        tokens, keys_by_order = ngrams(batch["text"], order)
        positions = tokens.places()
        for length, keys in enumerate(keys_by_order, 1):
            keys, counts = tally(keys[valid_ngram_mask(positions, length)])
            runs = exchange.partition_by_hash_range(
                keys, n_pages, keys=keys, counts=counts.astype(np.uint32)
            )
            yield from runs.append_column(
                "single", pa.repeat(length == 1, len(runs))
            ).to_batches()


def _build_page(runs: pa.Table) -> pa.Table:
    def merge_counts(partial_counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys = exchange.concat_runs(partial_counts, "keys", np.uint64)
        return tally(keys, exchange.concat_runs(partial_counts, "counts", np.uint32))

    bits = bloom.build_filter(*merge_counts(runs))
    words, counts = merge_counts(runs.filter(runs["single"]))
    return pa.table(
        {
            "range": runs["range"][:1],
            "bits": [bits.tobytes()],
            "words": [words.tobytes()],
            "counts": [counts.tobytes()],
            "n_blocks": [len(bits)],
            "n_words": [len(words)],
            "n_tokens": [int(counts.sum())],
        }
    )
