"""Tests for adjacency list parsing and friend recommendation rules."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from kithlex.operators import skew
from kithlex.operators.friends.adjacency import recommend, generate_wedges
from kithlex.settings import PARTNERS_PER_TASK
from kithlex.sources.adjacency import parse_lines
from tests.support import assert_same_rows, configured, create_df, collect_sorted_rows

FRIEND_LISTS_SCHEMA = "user_id BIGINT, friends ARRAY<BIGINT>"

LEAVES = range(1, 13)

# Small graphs with hand-computed expected recommendations.
CASES = {
    "more mutual friends rank first": (
        [
            (1, [2, 3]),
            (2, [1, 3, 4, 5]),
            (3, [1, 2, 5]),
            (4, [2]),
            (5, [2, 3]),
            (6, []),
        ],
        {1: [5, 4], 3: [4], 4: [1, 3, 5], 5: [1, 4]},
    ),
    "ties go to the smaller id and are cut at ten": (
        [(0, list(LEAVES)), *((leaf, [0]) for leaf in LEAVES)],
        {leaf: [other for other in LEAVES if other != leaf][:10] for leaf in LEAVES},
    ),
    "a listing on one side excludes the pair": (
        [(1, [4, 3, 2]), (3, [2])],
        {2: [4], 3: [4], 4: [2, 3]},
    ),
    "a repeated id is offered to itself twice": (
        [(1, [2, 2, 3])],
        {2: [3, 2, 2], 3: [2]},
    ),
    "lines of one user are not merged": ([(1, [2]), (1, [3])], {}),
    "a repeated line counts again": (
        [(1, [2, 4]), (1, [2, 4]), (5, [2, 3])],
        {2: [4, 3], 3: [2], 4: [2]},
    ),
    "listing oneself changes nothing": ([(1, [1, 2, 3])], {2: [3], 3: [2]}),
}

VALID_LINE_CASES = {
    "1\t2,3": (1, [2, 3]),
    "6\t": (6, []),
    "1\t2, 3 ": (1, [2, 3]),
    "-1\t+2": (-1, [2]),
    "1\t2\tignored": (1, [2]),
    "0000000000000000000000007\t-9223372036854775808": (7, [-(2**63)]),
}

# Synthetic malformed lines and their expected rejection reasons.
INVALID_LINE_CASES = {
    None: "null_line",
    "": "blank",
    "6": "no_tab",
    "x\t2,": "bad_user_id",
    "1_0\t2": "bad_user_id",
    "9223372036854775808\t2": "bad_user_id",
    "1\t2,": "bad_friend_id",
    "1\t ": "bad_friend_id",
    "1\t2.0": "bad_friend_id",
    "1\t- 2": "bad_friend_id",
    "1\t\N{ARABIC-INDIC DIGIT THREE}": "bad_friend_id",
}


@pytest.fixture(scope="module")
def answers(spark):
    """Compute recommendations for all `CASES` in one run, giving each its own range of 100 IDs."""
    rows = [
        (100 * case_index + user, [100 * case_index + friend for friend in friends])
        for case_index, (friend_lists, _) in enumerate(CASES.values())
        for user, friends in friend_lists
    ]
    results_by_case = {name: {} for name in CASES}
    for user, recommendations in collect_sorted_rows(
        recommend(create_df(spark, FRIEND_LISTS_SCHEMA, rows))
    ):
        results_by_case[list(CASES)[user // 100]][user % 100] = [
            candidate % 100 for candidate in recommendations
        ]
    return results_by_case


@pytest.mark.parametrize("name", CASES)
def test_recommendation_rule(answers, name):
    assert answers[name] == CASES[name][1]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lines_are_parsed_or_rejected_with_reason(spark, ansi):
    lines_df = create_df(
        spark,
        "line STRING",
        [(line,) for line in [*VALID_LINE_CASES, *INVALID_LINE_CASES]],
    )
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        rows = parse_lines(lines_df).collect()
    assert {
        r.line: (r.user_id, r.friends) for r in rows if r.reason is None
    } == VALID_LINE_CASES
    assert {r.line: r.reason for r in rows if r.reason} == INVALID_LINE_CASES


def test_recommend_ignores_nulls_and_applies_user_filter_and_top_k(spark):
    adjacency_df = create_df(
        spark,
        FRIEND_LISTS_SCHEMA,
        [(1, [2, None, 3, 4]), (None, [2, 5]), (6, None), (7, [4, 2])],
    )
    assert collect_sorted_rows(recommend(adjacency_df, k=1, users=[2, 3, 3, 99])) == [
        (2, [4]),
        (3, [2]),
    ]


def test_tiling_generates_each_position_pair_once(spark):
    rows = [(length, [n * n % 7 for n in range(length)]) for length in range(11)]
    expected = [
        (user, *sorted(pair))
        for user, friends in rows
        for pair in combinations(friends, 2)
    ]
    assert_same_rows(
        generate_wedges(create_df(spark, FRIEND_LISTS_SCHEMA, rows), tile_size=3),
        expected,
    )


def test_merging_duplicate_lines_preserves_total_weight(spark):
    duplicate_row = (0, [1, *range(100, 140)])
    adjacency_df = create_df(
        spark, FRIEND_LISTS_SCHEMA, [duplicate_row, duplicate_row, (0, [1, 2, 3, 4])]
    )
    with configured(spark, {PARTNERS_PER_TASK.key: "60"}):
        assert collect_sorted_rows(recommend(adjacency_df, k=2, users=[1])) == [
            (1, [100, 101])
        ]


@pytest.mark.parametrize(
    "long_lengths", [[], [60, 45, 30, 30, 12]], ids=["short", "long"]
)
def test_random_lists_with_duplicates_match_brute_force(
    spark, tiny_limits, monkeypatch, long_lengths
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 3)
    rng = random.Random(7)
    weights = [1 / (user + 3) for user in range(200)]
    lengths = [*long_lengths, *rng.choices(range(9), k=200)]
    rows = [
        (rng.randrange(200), rng.choices(range(200), weights, k=n)) for n in lengths
    ]
    rows += [rows[1], *((0, [friend]) for friend in range(25))]

    existing_edges = {
        frozenset((user, friend)) for user, friends in rows for friend in friends
    }
    pair_counts = Counter(
        tuple(sorted(pair)) for _, friends in rows for pair in combinations(friends, 2)
    )
    candidates_by_user = defaultdict(list)
    for (src, dst), mutual_count in pair_counts.items():
        if frozenset((src, dst)) not in existing_edges:
            candidates_by_user[src].append((-mutual_count, dst))
            candidates_by_user[dst].append((-mutual_count, src))
    expected = [
        (user, [dst for _, dst in sorted(candidates)[:10]])
        for user, candidates in candidates_by_user.items()
    ]

    assert_same_rows(recommend(create_df(spark, FRIEND_LISTS_SCHEMA, rows)), expected)
