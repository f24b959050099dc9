"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from contextlib import contextmanager
from fractions import Fraction
from itertools import combinations, pairwise
from unittest import mock

import pytest
from hypothesis import given
from hypothesis import strategies as st

from kithlex.llm import queries, similarity
from kithlex.llm.similarity import components, tiles
from kithlex.llm.similarity.occurrence import merge_skip
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_ids,
    generate_text,
    replace_random_words,
    read_sample_rows,
    split_words,
)
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    get_sample_data_dir,
)


def make_word_sequence(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


ROWS = [
    *with_ids(EDGE_CASE_TEXTS * 2),
    *with_ids(
        (
            replace_random_words(generate_text(1, 120), seed, seed % 7)
            for seed in range(120)
        ),
        100,
    ),
    *with_ids(
        (
            f"{generate_text(2, 60)} {generate_text(seed, seed % 40)}"
            for seed in range(300, 350)
        ),
        300,
    ),
    # Only adjacent documents in this chain meet the similarity threshold.
    *with_ids(
        (make_word_sequence(10 * step, 10 * step + 100) for step in range(25)), 400
    ),
    # One pair with a Jaccard similarity of exactly 0.75, and one just below it.
    *with_ids(
        [
            make_word_sequence(1000, 1079),
            make_word_sequence(1000, 1104),
            make_word_sequence(2000, 2078),
        ],
        500,
    ),
    *with_ids(
        [make_word_sequence(2000, 2104), "two\twords", "words two", "ÉCOLE", "école"],
        510,
    ),
    *with_ids(
        [
            generate_text(3, 40_000),
            replace_random_words(generate_text(3, 40_000), 1, 300),
        ],
        600,
    ),
    *[(700, generate_text(4, 50))] * 2,
    *[
        (700, generate_text(5, 50)),
        (None, generate_text(5, 50)),
        (None, generate_text(6, 50)),
        (-(2**62), generate_text(1, 120)),
    ],
]


def brute_force_similarity(rows, width=5, threshold=Fraction(3, 4)):
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (split_words(text) for _, text in rows)
    ]
    groups = [{index} for index in range(len(rows))]
    link_counts = Counter()
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and overlap >= threshold * (len(left) + len(right) - overlap):
            link_counts.update([i, j])
            if groups[i] is not groups[j]:
                groups[i] |= groups[j]
                for member in groups[i]:
                    groups[member] = groups[i]
    for index, (doc_id, _) in enumerate(rows):
        member_ids = [
            rows[member][0] for member in groups[index] if rows[member][0] is not None
        ]
        yield doc_id, len(shingle_sets[index]), min(
            member_ids, default=None
        ), link_counts[index]


@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 20), min_size=1), st.integers(1, 4)),
        max_size=8,
    ),
    st.integers(1, 12),
    st.integers(0, 22),
)
def test_merge_skip_drops_only_members_below_min_count(weighted_sets, min_count, stop):
    totals = [
        (m, sum(weight for members, weight in weighted_sets if m in members))
        for m in range(stop)
    ]
    posting_lists = [sorted(members) for members, _ in weighted_sets]
    weights = [w for _, w in weighted_sets]
    assert list(merge_skip(posting_lists, weights, min_count, stop)) == [
        t for t in totals if t[1] >= min_count
    ]


def test_labels_connected_components_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 150)
    nodes = random.Random(1).sample(range(-(10**18), 10**18), 1000)
    chain = nodes[:700]
    star = nodes[700:998]
    pair = nodes[998:]
    edges = [*pairwise(chain), *((star[0], node) for node in star), pair, pair[::-1]]
    labels_df = components.component_labels(
        create_df(spark, "node long, root long", edges), len(edges)
    )
    assert dict(collect_sorted_rows(labels_df)) == {
        n: min(component) for component in (chain, star, pair) for n in component
    }


@pytest.mark.parametrize("block_size", [256, 24])
def test_link_counts_match_brute_force(spark, block_size):
    docs_df = documents(spark, ROWS)
    result_df = similarity.near_duplicates(
        docs_df, count_links=True, block_size=block_size
    )
    assert_same_rows(result_df, brute_force_similarity(ROWS))


def test_groups_are_exact_when_dense_clusters_are_connected_first(spark, tiny_limits):
    result_df = similarity.near_duplicates(documents(spark, ROWS), block_size=32)
    assert_same_rows(result_df, (row[:3] for row in brute_force_similarity(ROWS)))


def test_custom_shingle_width_and_threshold(spark):
    rows = with_ids(generate_text(seed, 3 + seed % 9, 5) for seed in range(150))
    result_df = similarity.near_duplicates(
        documents(spark, rows), 2, 0.4, count_links=True
    )
    assert_same_rows(result_df, brute_force_similarity(rows, 2, Fraction(2, 5)))


@contextmanager
def comparisons():
    """Record the number of candidate set pairs in the tiles of each search."""
    original_search, pair_counts = tiles._search, []

    def counting_search(tiles_df, threshold):
        pair_count_expr = "coalesce(sum(size(sets) * size(coalesce(queries, sets))), 0)"
        pair_counts.append(tiles_df.selectExpr(pair_count_expr).first()[0])
        return original_search(tiles_df, threshold)

    with mock.patch.object(tiles, "_search", counting_search):
        yield pair_counts


def test_near_duplicate_cluster_avoids_all_pairs_comparison(spark):
    rows = with_ids(
        replace_random_words(generate_text(1, 150), seed, 1) for seed in range(3000)
    )
    with comparisons() as pair_counts:
        group_ids = {
            row[2]
            for row in collect_sorted_rows(
                similarity.near_duplicates(documents(spark, rows))
            )
        }
    assert group_ids == {0}
    assert 0 < sum(pair_counts) < 150 * len(rows)


def test_links_between_near_identical_texts_are_counted_in_linear_time(spark):
    similar_texts = [
        replace_random_words(generate_text(1, 150), seed, 1) for seed in range(3000)
    ]
    rows = with_ids(
        [
            *similar_texts,
            *similar_texts[:10],
            replace_random_words(generate_text(1, 150), -1, 3),
        ]
    )
    with comparisons() as pair_counts:
        actual = collect_sorted_rows(
            similarity.near_duplicates(documents(spark, rows), count_links=True)
        )
    assert {row[2:] for row in actual} == {(0, len(rows) - 1)}
    assert sum(pair_counts) < 5 * len(rows)


def test_link_counts_are_exact_within_and_between_cliques(
    spark, tiny_limits, monkeypatch
):
    monkeypatch.setattr(tiles, "_BUNDLE_SIZE", 2)
    # The second text matches some near-duplicates of the first; the third is a prefix of both.
    base_texts = [
        make_word_sequence(0, 144),
        make_word_sequence(0, 124),
        make_word_sequence(0, 80),
    ]
    variants = [
        replace_random_words(base_texts[seed % 3], seed, 1 + seed % 4)
        for seed in range(360)
    ]
    rows = with_ids([*base_texts, *variants, *variants[:20]])
    result_df = similarity.near_duplicates(
        documents(spark, rows), count_links=True, block_size=16
    )
    assert_same_rows(result_df, brute_force_similarity(rows))


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 120)
    other_text = generate_text(2, 120)
    expected = [
        (3, text, "en"),
        (3, other_text, None),
        (None, generate_text(3, 50), "de"),
        (8, None),
        (9, ""),
    ]
    duplicates = [
        (3, text, "en"),
        (5, replace_random_words(text, 1, 1), "fr"),
        (None, other_text, "en"),
        (8, None),
    ]
    docs_df = documents(spark, duplicates + expected)
    result_df = similarity.keep_one_of_each_group(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        documents(spark, expected)
    )


def test_empty_table(spark):
    assert collect_sorted_rows(similarity.near_duplicates(documents(spark, []))) == []


def test_query_matches_brute_force(spark):
    expected = brute_force_similarity(read_sample_rows("documents", "doc_id", "text"))
    assert_same_rows(
        queries.near_duplicate_groups(spark, get_sample_data_dir("sf0.001")), expected
    )
