"""Tests for top-k vector search against brute-force pairwise scoring."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kithlex.llm import queries, search
from kithlex.llm.search.ball_tree import BallTree, TopK
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, read_sample_rows
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    get_sample_data_dir,
)


def brute_force_top_k(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), n)
            for n, v in candidate_rows
            if n != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def table(spark, rows, element_type="long"):
    vectors_df = create_df(spark, f"vec_id long, embedding array<{element_type}>", rows)
    return vectors_df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


@pytest.mark.parametrize("tile_values", [1 << 21, 1500])
def test_handles_ties_duplicates_and_edge_case_rows(spark, tile_values):
    vectors = (
        np.random.default_rng(1).integers(-3, 4, (700, 4)).tolist()
        + [[3, 3, 3, 3]] * 400
    )
    rows = [
        *enumerate(vectors),
        (-5, [0, 0, 0, 0]),
        (-6, []),
        (-7, [9]),
        *[(-8, [9] * 5)] * 2,
    ]
    query_rows = rows[:1100:25] + rows[-5:-1]
    invalid_rows = [
        (None, [9, 9, 9, 9]),
        (5000, None),
        (5001, [9, None, 9, 9]),
        (5002, [2**62] * 4),
    ]
    result_df = search.top_k(
        table(spark, query_rows + query_rows[:3] + invalid_rows),
        table(spark, rows + invalid_rows),
        7,
        tile_values,
    )
    assert_same_rows(result_df, brute_force_top_k(query_rows, rows, 7))


def test_scores_are_exact_beyond_double_precision(spark):
    rows = [(n, [2**30 + 1, n * 7 % 11]) for n in range(300)]
    result_df = search.top_k(table(spark, rows[:5]), table(spark, rows), 40)
    assert_same_rows(result_df, brute_force_top_k(rows[:5], rows, 40))


def test_handles_floats_and_fewer_than_k_vectors(spark):
    rows = [(1, [0.5, 0.25]), (2, [-1.5, 2.0]), (3, [1.0, 1.0])]
    vectors_df = table(
        spark, [*rows, (4, [math.nan, 1.0]), (5, [math.inf, 1.0])], "float"
    )
    assert_same_rows(
        search.top_k(vectors_df, vectors_df, 20), brute_force_top_k(rows, rows, 20)
    )


def test_quantise_rounds_down_and_maps_invalid_values_to_null(spark):
    vectors_df = table(
        spark, [(1, [0.99, -0.001, None, math.nan, -math.inf, 1e38])], "float"
    )
    [(quantised,)] = collect_sorted_rows(
        vectors_df.select(search.quantise(F.col("embedding")))
    )
    assert quantised == [63, -1, None, None, None, None]


def test_bounds_and_score_thresholds_prune_candidates():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 8))
    centres *= 1000 / np.linalg.norm(centres, axis=1, keepdims=True)
    vectors = (np.tile(centres, (500, 1)) + rng.normal(0, 10, (20_000, 8))).astype(
        np.int64
    )
    tree = BallTree(np.arange(len(vectors)), vectors)
    query_ids = np.arange(40)

    def count_scored(min_score):
        return tree.search(
            query_ids, vectors[:40], TopK(np.full(40, min_score), query_ids, 5)
        )

    assert (
        count_scored(2_000_000)
        < count_scored(990_000)
        < count_scored(-(10**9))
        < 0.3 * 40 * len(vectors)
    )


def test_empty_tables(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(1, [1])])
    assert (
        collect_sorted_rows(search.top_k(empty_df, single_row_df, 3))
        == collect_sorted_rows(search.top_k(single_row_df, empty_df, 3))
        == []
    )


def test_query_matches_brute_force(spark):
    embeddings = read_sample_rows("embeddings", "vec_id", "embedding")
    rows = [
        (vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in embeddings
    ]
    result_df = queries.nearest_vectors(spark, get_sample_data_dir("sf0.001"))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_same_rows(
        result_df,
        brute_force_top_k([row for row in rows if row[0] % 20 == 0], rows, 20),
    )
