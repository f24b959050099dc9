"""Tests for sequence packing, using naive best-fit and the tokenizers library as references."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kithlex.llm import packing, queries, word_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load_reference_tokenizer,
    with_ids,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, collect_sorted_rows, get_sample_data_dir

ROWS = [
    *with_ids(
        [
            *EDGE_CASE_TEXTS,
            "the " * 63,
            "the " * 64,
            "the " * 127,
            generate_text(1, 50_000),
        ]
    ),
    *with_ids(
        (generate_text(seed, seed % 45).replace(" k", ", K") for seed in range(300)),
        100,
    ),
    *[(None, "no id"), (500, "twice over"), (500, "twice over"), (500, "same id")],
]


def expected_pieces(rows, window):
    tokenizer = load_reference_tokenizer(queries.WORD_TOKENIZER)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), window):
            chunk = ids[start : start + window]
            yield doc_id, len(ids), start, len(chunk), chunk.tobytes()


def compute_fill_ratio(packed_df, window):
    """Return the fraction of sequence capacity used, asserting that chunks are contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df.select("sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= window
    return sum(sequence_lengths.values()) / (window * len(sequence_lengths))


def pack(docs_df, **options):
    ids = word_tokens.encode(F.col("text"), queries.WORD_TOKENIZER)
    return packing.pack_documents(docs_df, ids, 64, **options)


@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_each_chunk_is_placed_in_best_fit_window(case):
    window, lengths = case
    open_windows, capacities = packing.OpenWindows(window), []
    for length in lengths:
        best_fit = min(
            (capacity for capacity in capacities if capacity >= length), default=window
        )
        window_id, offset = open_windows.place(length)
        capacities += [window] * (window_id == len(capacities))
        assert capacities[window_id] == best_fit == window - offset
        capacities[window_id] -= length


@pytest.mark.parametrize("pool_bytes", [16 << 20, 60_000])
def test_every_token_is_packed_exactly_once(spark, pool_bytes):
    packed_df = pack(documents(spark, ROWS), end_id=1, pool_bytes=pool_bytes)
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected_pieces(ROWS, 64))
    assert compute_fill_ratio(packed_df, 64) > 0.98


def test_packing_is_independent_of_partitioning(spark):
    docs_df = documents(spark, ROWS[-200:])
    original, repartitioned = (
        collect_sorted_rows(pack(df, pool_bytes=5000))
        for df in (docs_df, docs_df.repartition(5))
    )
    assert original == repartitioned


def test_sequences_are_concatenated_and_padded(spark):
    docs_df = documents(spark, with_ids(["aaaa" * 3, "bbbb" * 5, None, "cccc" * 2]))
    packed_df = packing.pack_documents(docs_df, F.col("text").cast("binary"), window=4)
    assert collect_sorted_rows(
        packing.build_sequences(packed_df, window=4, pad_id=0x2E2E2E2E)
    ) == [
        (0, b"bbbb" * 4, [4]),
        (1, b"aaaa" * 3 + b"bbbb", [3, 1]),
        (2, b"cccc" * 2 + b"...." * 2, [2]),
    ]


def test_empty_table(spark):
    assert collect_sorted_rows(pack(documents(spark, []), end_id=1)) == []


def test_rejects_tokenizer_that_crosses_word_boundaries(spark):
    with pytest.raises(ValueError, match="ends of words"):
        word_tokens.encode(F.col("text"), queries.BYTE_TOKENIZER)


def test_query_packs_sample_with_high_fill_ratio(spark):
    packed_df = queries.packed_sequences(spark, get_sample_data_dir("sf0.001"))
    expected = expected_pieces(read_sample_rows("documents", "doc_id", "text"), 2048)
    assert_same_rows(
        packed_df.select("doc_id", "doc_tokens", "start", "length", "ids_crc32"),
        ((*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected),
    )
    assert compute_fill_ratio(packed_df, 2048) > 0.98
