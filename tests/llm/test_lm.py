"""Tests for language model scoring against exact counts and on held-out text."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from kithlex.llm import lm, queries
from kithlex.llm.lm import bloom
from kithlex.storage.scratch import scratch_scope
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_ids,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows, get_sample_data_dir

TRAINING_ROWS = with_ids(
    [*EDGE_CASE_TEXTS, *(generate_text(seed, 80, 30) for seed in range(40))]
)
SCORING_ROWS = [
    *TRAINING_ROWS,
    *with_ids(
        [
            generate_text(99, 60),
            generate_text(98, 300_000, 30),
            "y" * 49 + " " + "y" * 50,
        ],
        100,
    ),
    *[(None, "kalo the"), (7, "same id, other text"), (500, "ka ka"), (500, "ka ka")],
]


def tokenize(text):
    return [*split_words(text), None]


def unigram_scores(training_rows, scoring_rows):
    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    total = counts.total()
    for doc_id, text in scoring_rows:
        token_counts = [counts[token] for token in tokenize(text)]
        log_probs = (
            math.log10((n + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for n in token_counts
        )
        yield doc_id, len(token_counts), sum(
            n > 0 for n in token_counts
        ), total, math.fsum(log_probs)


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    keys = np.random.default_rng(1).integers(0, 2**64, 100_000, np.uint64)
    counts = np.append(10**9 // np.arange(1, 50_001) ** 2 + 1, np.zeros(50_000, int))
    filter_words = bloom.build_filter(keys, counts)
    levels = bloom.read(
        filter_words,
        keys,
        np.zeros(len(keys), int),
        np.full(len(keys), len(filter_words)),
    )
    assert (levels >= bloom.quantise(counts)).all()
    assert (levels > bloom.quantise(counts)).mean() < 0.01
    estimated_counts = bloom.LEVEL_COUNT_ESTIMATES[bloom.quantise(counts)]
    assert estimated_counts == pytest.approx(counts, rel=0.25)


@pytest.mark.parametrize("order", [2, 3])
def test_baseline_is_exact_and_scores_match_without_broadcast(spark, order):
    model = lm.fit(documents(spark, TRAINING_ROWS), order)
    broadcast_rows = collect_sorted_rows(
        lm.score(documents(spark, SCORING_ROWS), model)
    )
    assert_same_rows(
        [row[:5] for row in broadcast_rows], unigram_scores(TRAINING_ROWS, SCORING_ROWS)
    )
    assert all(-math.inf < row[5] < 0 for row in broadcast_rows)
    assert_same_rows(
        lm.score(documents(spark, SCORING_ROWS), model, max_broadcast_bytes=0),
        broadcast_rows,
    )


def test_score_approximates_exact_count_model(spark):
    smoothing = lm.Smoothing()
    padded_sequences = [[None, *tokenize(text)] for _, text in TRAINING_ROWS]
    unigrams = Counter(token for tokens in padded_sequences for token in tokens[1:])
    bigrams = Counter(
        pair for tokens in padded_sequences for pair in zip(tokens, tokens[1:])
    )

    def compute_log_prob(history, token):
        unigram_prob = (unigrams[token] + 0.1) / (
            unigrams.total() + 0.1 * (len(unigrams) + 1)
        )
        weight = smoothing.prior * max(unigrams[history], 1) ** smoothing.growth
        return math.log10(
            (bigrams[history, token] + weight * unigram_prob)
            / (unigrams[history] + weight)
        )

    docs_df = documents(spark, TRAINING_ROWS)
    for row, tokens in zip(
        collect_sorted_rows(lm.score(docs_df, lm.fit(docs_df)))[-40:],
        padded_sequences[-40:],
    ):
        assert row[5] == pytest.approx(
            sum(map(compute_log_prob, tokens, tokens[1:])), rel=0.03
        )


def test_word_order_affects_model_score_but_not_baseline(spark):
    model = lm.fit(documents(spark, with_ids(["one two three four five six"] * 200)))
    rows = with_ids(["one two three four five six", "six five four three two one"])
    forward, backward = collect_sorted_rows(lm.score(documents(spark, rows), model))
    assert forward[4] == pytest.approx(backward[4])
    assert forward[5] > forward[4] > backward[5]


def test_saved_model_is_usable_after_scratch_cleanup(spark, tmp_path):
    docs_df = documents(spark, TRAINING_ROWS)
    path = str(tmp_path / "model")
    with scratch_scope(spark):
        model = lm.fit(docs_df, order=3)
        expected = collect_sorted_rows(lm.score(docs_df, model))
        model.write(path)
    assert_same_rows(lm.score(docs_df, lm.LanguageModel.read(spark, path)), expected)


@pytest.mark.parametrize("limit", [-1, 1 << 20])
def test_empty_tables(spark, limit):
    empty_df = documents(spark, [])
    single_row_df = documents(spark, [(1, "some words")])
    untrained = lm.fit(empty_df)
    assert collect_sorted_rows(
        lm.score(single_row_df, untrained, max_broadcast_bytes=limit)
    ) == [(1, 3, 0, 0, 0.0, 0.0)]
    assert (
        collect_sorted_rows(lm.score(empty_df, untrained, max_broadcast_bytes=limit))
        == []
    )


def test_query_outperforms_baseline_on_held_out_documents(spark):
    rows = read_sample_rows("documents", "doc_id", "text", scale="sf0.01")
    training_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 10]
    result = collect_sorted_rows(
        queries.language_model_scores(spark, get_sample_data_dir("sf0.01"))
    )
    assert_same_rows(
        [(row[0], *row[2:6]) for row in result], unigram_scores(training_rows, rows)
    )
    held_out_rows = [row for row in result if row[1]]
    assert len(held_out_rows) == len(rows) - len(training_rows)
    assert sum(row[6] for row in held_out_rows) > sum(row[5] for row in held_out_rows)
