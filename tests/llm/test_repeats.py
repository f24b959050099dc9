"""Tests for suffix array deduplication against brute-force sliding window counts."""

import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from kithlex.llm import queries, repeats
from kithlex.llm.repeats.suffix_array import common_prefix_lengths, suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_ids,
    generate_text,
    replace_random_words,
    read_sample_rows,
)
from tests.support import assert_same_rows, collect_sorted_rows, get_sample_data_dir

PASSAGE = generate_text(1, 70)
LONG = generate_text(2, 30_000)
ROWS = [
    *with_ids(EDGE_CASE_TEXTS),
    *with_ids(
        (
            f"{generate_text(n, n % 50)} {PASSAGE} {generate_text(-n, 30)}."
            for n in range(10, 160)
        ),
        100,
    ),
    *with_ids(
        [
            generate_text(3, 400),
            replace_random_words(generate_text(3, 400), 1, 3),
            replace_random_words(generate_text(3, 400), 2, 9),
        ],
        300,
    ),
    *with_ids(
        [LONG, LONG[40_000:150_000], "ab" * 100 + "a", "cd" * 101, "é" * 150], 400
    ),
    *with_ids(
        ["q" * 199, "q" * 199, "r" * 200, "s" * 200, "s" * 200, "t" * 120, "t" * 120],
        500,
    ),
    *[(600, generate_text(4, 90))] * 2,
    *[
        (601, generate_text(5, 90)),
        (601, PASSAGE),
        (None, generate_text(6, 90)),
        (None, f"so {PASSAGE}"),
    ],
]


def brute_force_remove_repeats(rows, width):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[pos : pos + width]
        for text in texts
        for pos in range(len(text) - width + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for pos in range(len(text) - width + 1):
            if counts[text[pos : pos + width]] > 1:
                removal_mask[pos : pos + width] = b"\1" * width
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        )
        spans = [(run[0], run[-1] + 1) for run in runs]
        yield doc_id, len(text), spans, bytes(
            b for b, is_removed in zip(text, removal_mask) if not is_removed
        )


def run_repeat_removal(spark, rows, **options):
    result = repeats.remove_repeats(documents(spark, rows), **options).collect()
    return [(row[0], row[1], list(map(tuple, row[2])), bytes(row[3])) for row in result]


@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=120),
    st.integers(1, 130),
)
def test_suffix_and_lcp_arrays_match_brute_force(values, depth):
    text = bytes(values)
    order = suffix_array(np.frombuffer(text, np.uint8), depth)
    assert order.tolist() == sorted(
        range(len(text)), key=lambda pos: text[pos : pos + depth]
    )
    prefixes = [text[pos : pos + depth] for pos in order]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert (
        common_prefix_lengths(np.frombuffer(text, np.uint8), order, depth).tolist()
        == expected_lcp
    )


@pytest.mark.parametrize("shard_bytes", [1 << 19, 1])
def test_finds_all_repeats_regardless_of_shard_size(spark, tiny_limits, shard_bytes):
    assert_same_rows(
        run_repeat_removal(spark, ROWS, shard_bytes=shard_bytes),
        brute_force_remove_repeats(ROWS, 200),
    )


@pytest.mark.parametrize("width", [1, 14])
def test_short_windows_over_binary_alphabet(spark, width):
    rng = random.Random(width)
    rows = with_ids("".join(rng.choices("ab", k=n)) + "xyz"[n:] for n in range(90))
    assert_same_rows(
        run_repeat_removal(spark, rows, width=width, shard_bytes=200),
        brute_force_remove_repeats(rows, width),
    )


def test_strip_repeats_preserves_schema_and_utf8_boundaries(spark):
    # In UTF-8, "é" and "©" share their last byte; "é" and "è" share their first.
    rows = [
        (1, f"oneé{PASSAGE}étwo", "en", None, 0),
        (2, f"three©{PASSAGE}èfour", None, "web", None),
        (3, PASSAGE, "en", "web", 0),
        (None, None, None, None, None),
        (5, "", "en", "web", 0),
        (6, generate_text(9, 90), "en", "web", 77),
    ]
    docs_df = documents(spark, rows)
    stripped_df = repeats.strip_repeats(docs_df)
    assert stripped_df.dtypes == docs_df.dtypes
    expected = [
        (1, "onetwo", "en", None, 6),
        (2, "threefour", None, "web", 9),
        *rows[3:],
    ]
    assert_same_rows([row[:5] for row in collect_sorted_rows(stripped_df)], expected)


def test_empty_table(spark):
    assert run_repeat_removal(spark, []) == []


def test_query_matches_brute_force(spark):
    rows = read_sample_rows("documents", "doc_id", "text")
    expected = (
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in brute_force_remove_repeats(
            rows, 200
        )
    )
    assert_same_rows(
        queries.repeated_passages(spark, get_sample_data_dir("sf0.001")), expected
    )
