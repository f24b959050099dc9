"""Compute smoothed n-gram probabilities from a model's Bloom filter."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlex.llm import documents, exchange
from kithlex.llm.arrays import Ragged, tally
from kithlex.llm.lm import bloom
from kithlex.llm.lm.model import (
    TEXT_BYTES_PER_PAGE,
    LanguageModel,
    ModelPages,
    ngrams,
    valid_ngram_mask,
)
from kithlex.llm.tasks import map_group_pairs, map_groups, map_partitions, rebatch

MAX_BROADCAST_BYTES = 256 << 20

_BATCH_BYTES = 1 << 20
_SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"

LookupFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters for converting counts to probabilities.

    Unigrams use additive smoothing: `pseudo_count` is added to every token, including one unknown
    token. A context seen c times is interpolated with the next lower order, weighted as
    `prior * c ** growth` observations. This follows Heaps' law for the number of distinct
    continuations of the context.
    """

    pseudo_count: float = 0.1
    prior: float = 30.0
    growth: float = 0.7


def score(
    docs: DataFrame,
    model: LanguageModel,
    smoothing: Smoothing = Smoothing(),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Score the full `text` of each row. Null text is treated as empty and has only an end token.

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, and two
    log10 probabilities: `score` from the filter's n-grams and `base_score` from exact unigram
    counts. Rows with null or duplicate ids are scored normally. Other columns are ignored, and
    empty input returns no rows.

    Models of up to `max_broadcast_bytes` are broadcast. For larger models, lookup keys are
    shuffled to the model's pages instead, with identical results.
    """
    scorer = _Scorer(model.order, model.n_tokens, model.n_words, smoothing)
    if model.n_bytes > max_broadcast_bytes:
        return _score_by_shuffle(docs, model, scorer)
    broadcast_pages = docs.sparkSession.sparkContext.broadcast(model.load())

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, "text", _BATCH_BYTES):
            yield from scorer.score(batch, broadcast_pages.value.look_up).to_batches()

    return map_partitions(
        docs.select(documents.doc_id(), documents.text()), score_batches, _SCORE_SCHEMA
    )


@dataclass(frozen=True)
class _Scorer:
    order: int
    n_tokens: int
    n_words: int
    smoothing: Smoothing

    def score(self, batch: pa.RecordBatch | pa.Table, lookup_fn: LookupFn) -> pa.Table:
        tokens, keys = ngrams(batch["text"], self.order)
        unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        levels, counts = lookup_fn(unique_keys)
        inverse = inverse.reshape(self.order, -1)
        positions = tokens.places()
        unigram_counts = counts[inverse[0]]
        token_mask = valid_ngram_mask(positions, 1)
        smoothed_probs = self._interpolated(
            bloom.LEVEL_COUNT_ESTIMATES[levels[inverse]], positions
        )
        return pa.table(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": tokens.sums(token_mask),
                "n_known": tokens.sums(token_mask & (unigram_counts > 0)),
                "train_tokens": np.full(len(tokens), self.n_tokens),
                "base_score": tokens.sums(
                    token_mask * np.log10(self._unigram(unigram_counts))
                ),
                "score": tokens.sums(token_mask * np.log10(smoothed_probs)),
            }
        )

    def _unigram(self, counts: np.ndarray) -> np.ndarray:
        pseudo_count = self.smoothing.pseudo_count
        return (counts + pseudo_count) / (
            self.n_tokens + pseudo_count * (self.n_words + 1)
        )

    def _interpolated(
        self, counts_by_order: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        clipped_counts = np.minimum(counts_by_order[0], self.n_tokens)
        probs = self._unigram(clipped_counts)
        for order, counts in enumerate(counts_by_order[1:], 2):
            context_counts = np.roll(clipped_counts, 1) * valid_ngram_mask(
                positions, order
            )
            # An n-gram cannot be more frequent than its prefix or suffix, so clipping to their
            # counts removes most false positives.
            clipped_counts = np.minimum(
                counts, np.minimum(context_counts, clipped_counts)
            )
            weight = (
                self.smoothing.prior
                * np.maximum(context_counts, 1) ** self.smoothing.growth
            )
            probs = (clipped_counts + weight * probs) / (context_counts + weight)
        return probs


def _score_by_shuffle(
    docs: DataFrame, model: LanguageModel, scorer: _Scorer
) -> DataFrame:
    n_bytes = documents.total_bytes(docs)
    n_pages = model.n_pages
    batches = exchange.assign_batches(docs, n_bytes)

    def build_requests(batch: pa.Table) -> pa.Table:
        keys, _ = tally(np.concatenate(ngrams(batch["text"], scorer.order)[1]))
        return exchange.tag_with_batch(
            exchange.partition_by_hash_range(keys, n_pages, keys=keys), batch
        )

    def score_batch(batch: pa.Table, responses: pa.Table) -> pa.Table:
        levels = exchange.concat_runs(responses, "levels", np.uint8)
        return scorer.score(
            batch,
            lambda _: (levels, exchange.concat_runs(responses, "counts", np.int64)),
        )

    # Replicate each page to spread the lookups when the corpus is larger than the training text.
    n_replicas = n_bytes // (n_pages * TEXT_BYTES_PER_PAGE) + 1
    first_replica = F.col("range") * n_replicas
    requests = map_groups(
        batches, "batch", build_requests, "range int, keys binary, batch int"
    )
    responses = map_group_pairs(
        requests.withColumn("copy", first_replica + F.col("batch") % n_replicas),
        model.pages.withColumn(
            "copy", F.explode(F.sequence(first_replica, first_replica + n_replicas - 1))
        ),
        "copy",
        _serve_lookups,
        "batch int, range int, levels binary, counts binary",
    )
    return map_group_pairs(batches, responses, "batch", score_batch, _SCORE_SCHEMA)


def _serve_lookups(questions: pa.Table, page: pa.Table) -> pa.Table:
    bits = (
        exchange.concat_runs(page, "bits", np.uint64)
        if len(page)
        else np.zeros(1, np.uint64)
    )
    pages = ModelPages(
        Ragged.from_lengths(bits, [len(bits)]),
        exchange.concat_runs(page, "words", np.uint64),
        exchange.concat_runs(page, "counts", np.int64),
    )
    keys = Ragged.from_arrow(questions["keys"], np.uint64)
    levels, counts = pages.look_up(keys.values)
    return exchange.build_responses(questions, keys, levels=levels, counts=counts)
