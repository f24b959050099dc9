"""Tests for piecewise fingerprints (against a byte-by-byte reference) and their similarity."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kithlex.llm import fingerprints
from kithlex.llm.arrays import mix64, window_hashes
from kithlex.llm.fingerprints import fingerprint, fingerprint_similarity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_ids,
    generate_text,
    replace_random_words,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows


def reference_fingerprint(text):
    data, block_size = (text or "").encode(), 3
    while block_size * 64 < len(data):
        block_size *= 2
    return f"{block_size}:{reference_signature(data, block_size)}:{reference_signature(data, 2 * block_size)}"


def reference_signature(data, block_size):
    width = 7 if block_size < 192 else 28
    windows = (data[pos : pos + width].ljust(width, b"\0") for pos in range(len(data)))
    hashes = [
        int(window_hashes(np.frombuffer(window, np.uint8), width)[0])
        for window in windows
    ]
    chunk_hashes = []
    hash_sum = 0
    last_boundary = -block_size
    for pos, window_hash in enumerate(hashes):
        hash_sum = (hash_sum + window_hash) % 2**64
        triggered = window_hash <= (2**64 - 1) // block_size
        if (
            triggered
            and 4 * (pos - last_boundary) >= block_size
            or pos == len(hashes) - 1
        ):
            chunk_hashes.append(hash_sum)
            hash_sum, last_boundary = 0, pos
    return "".join(
        fingerprints._BASE64[n] for n in mix64(np.array(chunk_hashes, np.uint64)) >> 58
    )


def has_early_boundary(text, block_size):
    hashes = window_hashes(np.frombuffer(text.encode(), np.uint8), 7)
    return int(hashes[:block_size].min()) <= (2**64 - 1) // block_size


def compute_similarities(spark, pairs):
    pairs_df = create_df(
        spark,
        "n long, a string, b string",
        ((n, *pair) for n, pair in enumerate(pairs)),
    )
    hashed_df = pairs_df.select(
        "n", *(fingerprint(F.col(name)).alias(name) for name in "ab")
    )
    scores_df = hashed_df.select(
        "n",
        fingerprint_similarity(hashed_df.a, hashed_df.b),
        fingerprint_similarity(hashed_df.b, hashed_df.a),
    )
    rows = collect_sorted_rows(scores_df.toDF("n", "forward", "backward"))
    assert all(forward == backward for _, forward, backward in rows)
    return [row[1] for row in rows]


def test_batched_fingerprints_match_reference(spark):
    rows = with_ids(
        [*EDGE_CASE_TEXTS, *(generate_text(seed, seed**2) for seed in range(0, 45, 3))]
    )
    rows += [(None, "no id"), (1, ""), (1, "")]
    result_df = documents(spark, rows).select("doc_id", fingerprint(F.col("text")))
    assert_same_rows(
        result_df, ((doc_id, reference_fingerprint(text)) for doc_id, text in rows)
    )
    assert (
        collect_sorted_rows(documents(spark, []).select(fingerprint(F.col("text"))))
        == []
    )


@pytest.mark.parametrize("stretch_bytes", [3, 29, 1000])
def test_chunks_span_buffer_boundaries(monkeypatch, stretch_bytes):
    monkeypatch.setattr(fingerprints, "_STRETCH_BYTES", stretch_bytes)
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 1500), generate_text(2, 3) * 40, ""]
    actual = fingerprints._compute_fingerprints(pa.array(texts)).to_pylist()
    assert actual == [reference_fingerprint(text) for text in texts]


def test_long_text_is_hashed_in_bounded_memory():
    texts = pa.array([generate_text(1, 1000) * 8000])
    tracemalloc.start()
    fingerprints._compute_fingerprints(texts)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < texts.nbytes


def test_signature_length_is_bounded_for_long_and_periodic_texts(spark):
    texts = [
        generate_text(1, 400_000),
        *(generate_text(seed, 1 + seed % 9) * 300 for seed in range(200)),
    ]
    actual = collect_sorted_rows(
        documents(spark, with_ids(texts)).select(fingerprint(F.col("text")))
    )
    assert max(len(part) for (value,) in actual for part in value.split(":")) <= 257


def test_short_period_text_is_chunked_throughout(spark):
    # Synthetic texts with a block size of 96, where any boundary trigger recurs every 16 bytes.
    texts = [f"refrain no. {number:03} " * 300 for number in range(100)]
    digests = fingerprints._compute_fingerprints(pa.array(texts)).to_pylist()
    signature_lengths = {
        text: len(digest.split(":")[1]) for text, digest in zip(texts, digests)
    }
    triggering_texts = [text for text in texts if has_early_boundary(text, 96)]
    assert triggering_texts and all(
        100 < signature_lengths[text] <= 257 for text in triggering_texts
    )
    edited_pairs = [
        (text, text[:-400] + generate_text(1, 100)[:400]) for text in triggering_texts
    ]
    assert min(compute_similarities(spark, edited_pairs)) > 0.8


def test_similarity_decreases_with_edit_size(spark):
    texts = [generate_text(seed, 300 + 40 * seed) for seed in range(30)]
    minor_edit_scores = compute_similarities(
        spark,
        [(text, "Inserted " + replace_random_words(text, 1, 2)) for text in texts],
    )
    truncated_scores = compute_similarities(
        spark, [(text, text[: len(text) * 6 // 10]) for text in texts]
    )
    unrelated_scores = compute_similarities(spark, zip(texts, texts[1:]))
    assert min(minor_edit_scores) > 0.75 > np.mean(truncated_scores) > 0.45
    assert min(truncated_scores) > 0.25 > max(unrelated_scores)


def test_end_of_long_text_affects_similarity(spark):
    text = generate_text(1, 100_000)
    [similarity] = compute_similarities(
        spark, [(text, text[:-60_000] + generate_text(2, 10_000))]
    )
    assert similarity == pytest.approx(0.85, abs=0.14)


def test_similarity_of_equal_empty_and_incomparable_texts(spark):
    pairs = [
        ("same", "same"),
        (None, ""),
        ("", "text"),
        (generate_text(1, 50), generate_text(1, 5000)),
    ]
    assert compute_similarities(spark, pairs) == [1.0, 1.0, 0.0, 0.0]
    null_similarity = fingerprint_similarity(F.lit(None).cast("string"), F.lit("3::"))
    assert collect_sorted_rows(spark.range(1).select(null_similarity)) == [(None,)]
