"""Test graph metrics that have no SQL equivalent against brute-force implementations."""

import random
from itertools import combinations, pairwise
from math import log

import pytest

from kithlex.operators.friends.network import Network
from kithlex.operators.friends.pairs import find_candidate_pairs
from kithlex.operators.graph.cohesion import compute_core_numbers
from kithlex.operators.graph.components import find_connected_components
from kithlex.operators.graph.personal_walks import rank_by_random_walk
from kithlex.operators.graph.reach import compute_hop_distances
from kithlex.operators.graph.triangles import estimate_closure_rates
from kithlex.plans import network, recommendations
from kithlex.sources.tables import load
from tests import plain
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    scratch_sizes,
    read_table_rows,
)


@pytest.fixture(scope="module")
def graph(data_dir):
    return plain.build_graph(read_table_rows(data_dir, "friend_links"))


def build_network(spark, edges):
    return Network.from_links(create_df(spark, "friend_links", edges))


def test_core_numbers_match_peeling(spark, data_dir, graph):
    expected = [
        (user, len(graph[user]), core)
        for user, core in plain.core_numbers(graph).items()
    ]
    assert_same_rows(network.friend_core_numbers(spark, data_dir), expected)


def test_only_users_matching_condition_send_messages_to_neighbors(spark, tiny_limits):
    star = build_network(spark, [(0, leaf) for leaf in range(1, 31)])
    messages_df = star.degrees.selectExpr("user_id", "user_id AS sender_id")
    expected = [(False, 0, 7), *((True, user, user) for user in range(31))]
    assert_same_rows(star.send(messages_df, to_friends_if="sender_id = 7"), expected)


def test_core_numbers_converge_on_chains(spark):
    cliques = [*combinations(range(6), 2), *combinations(range(10, 15), 2)]
    edges = [*cliques, *pairwise([0, 20, 21, 22, 10]), *pairwise([1, *range(30, 43)])]
    cores = {
        user: core
        for user, _, core in collect_sorted_rows(
            compute_core_numbers(build_network(spark, edges))
        )
    }
    assert cores == plain.core_numbers(plain.build_graph(edges))


def test_thousand_edge_chains_converge_in_tens_of_iterations(spark):
    cliques = [*combinations(range(6), 2), *combinations(range(10, 15), 2)]
    bridge = [0, *range(1000, 2000), 10]
    tail = [11, *range(2000, 3000)]
    attached_cycle = [1, *range(3000, 3999), 1]
    isolated_cycle = [*range(4000, 5000), 4000]
    edges = [
        *cliques,
        *(
            edge
            for chain in (bridge, tail, attached_cycle, isolated_cycle)
            for edge in pairwise(chain)
        ),
    ]
    graph = plain.build_graph(edges)
    chain_network = build_network(spark, edges)
    with scratch_sizes() as table_sizes:
        cores = {
            user: core
            for user, _, core in collect_sorted_rows(
                compute_core_numbers(chain_network)
            )
        }
        distances = collect_sorted_rows(compute_hop_distances(chain_network, origin=2))
    assert len(table_sizes) < 100
    clique_cores = dict.fromkeys(range(6), 5) | dict.fromkeys(range(10, 15), 4)
    assert cores == dict.fromkeys(graph, 2) | dict.fromkeys(tail, 1) | clique_cores
    hops = plain.shortest_path_lengths(graph, 2)
    predecessors = {
        user: [f for f in graph[user] if hops[f] < hops[user]] for user in hops
    }
    parents = {
        user: min(friends, default=None) for user, friends in predecessors.items()
    }
    assert distances == [
        (user, hops.get(user), parents.get(user)) for user in sorted(graph)
    ]


def test_pagerank_matches_exact_solution_within_tolerance(spark, data_dir, graph):
    ppr_vectors = plain.personalized_pagerank(graph).values()
    expected = {
        user: sum(vector[user] for vector in ppr_vectors) / len(graph) for user in graph
    }
    scores = dict(collect_sorted_rows(network.friend_pagerank(spark, data_dir)))
    assert scores == pytest.approx(expected, rel=1e-3)


def test_random_walk_scores_are_within_error_bound(spark, data_dir, graph):
    rows = collect_sorted_rows(
        recommendations.recommendations_random_walk(spark, data_dir)
    )
    requested_users = {
        row[1] for row in read_table_rows(data_dir, "lookup_requests")
    } & graph.keys()
    _assert_walks(rows, graph, requested_users, tolerance=1e-4)


def test_random_walk_returns_full_top_k_for_hub_too_large_for_tolerance(spark):
    edges = [
        edge
        for neighbor in range(1, 151)
        for edge in ((0, neighbor), (neighbor, 1000 + neighbor % 12))
    ]
    rows = collect_sorted_rows(
        rank_by_random_walk(build_network(spark, edges), [0], tolerance=0.01)
    )
    assert [row[2] for row in rows] == [
        1001,
        1002,
        1003,
        1004,
        1005,
        1006,
        1000,
        1007,
        1008,
        1009,
    ]
    _assert_walks(rows, plain.build_graph(edges), {0}, tolerance=0.01)


def test_random_walk_returns_full_top_k_for_leaf_of_large_star(spark):
    star_df = spark.range(1, 20_001).selectExpr("0L AS user_id", "id AS friend_id")
    rows = collect_sorted_rows(rank_by_random_walk(Network.from_links(star_df), [5, 0]))
    assert [row[2] for row in rows] == [1, 2, 3, 4, 6, 7, 8, 9, 10, 11]
    exact_score = 0.85**2 / 1.85 / 20_000
    assert all(0 < row[3] == pytest.approx(exact_score, abs=1e-4) for row in rows)


def test_random_walk_passes_through_one_hub_to_neighbors_of_another(spark, tiny_limits):
    edges = [
        (-1, -2),
        (500, 1),
        *((-1 - neighbor % 2, neighbor) for neighbor in range(300)),
    ]
    rows = collect_sorted_rows(
        rank_by_random_walk(build_network(spark, edges), [-1, 500], tolerance=0.01)
    )
    assert [row[2] for row in rows if row[0] == -1] == list(range(1, 21, 2))
    assert len(rows) == 20
    _assert_walks(rows, plain.build_graph(edges), {-1, 500}, tolerance=0.01)


def _assert_walks(rows, graph, requested_users, tolerance):
    assert {row[0] for row in rows} <= requested_users
    exact_scores = plain.personalized_pagerank(graph)
    for user in requested_users:
        ranked = [row[1:] for row in rows if row[0] == user]
        assert ranked == sorted(ranked, key=lambda row: (-row[2], row[1]))
        assert [rank for rank, _, _ in ranked] == list(range(1, 11))[: len(ranked)]
        scores = {candidate: score for _, candidate, score in ranked}
        non_neighbors = graph.keys() - graph[user] - {user}
        assert scores.keys() <= non_neighbors
        cutoff_score = ranked[-1][2] if len(ranked) == 10 else 0
        for other in non_neighbors:
            error_bound = tolerance * len(graph[other])
            if other in scores:
                assert (
                    0
                    < scores[other]
                    == pytest.approx(exact_scores[user][other], abs=error_bound)
                )
            else:
                assert exact_scores[user][other] <= cutoff_score + error_bound


def test_hop_reach_is_within_tolerance_and_non_decreasing(spark, data_dir, graph):
    rows = collect_sorted_rows(network.approx_hop_reach(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (user, n) for user in sorted(graph) for n in (2, 3, 4)
    ]
    for user, hops, estimate in rows:
        reach = sum(
            0 < distance <= hops
            for distance in plain.shortest_path_lengths(graph, user).values()
        )
        assert estimate == pytest.approx(reach, rel=0.1, abs=2)
    assert all(
        prev[2] <= curr[2] for prev, curr in pairwise(rows) if prev[0] == curr[0]
    )


def test_closure_rate_is_exact_for_small_bands(spark, data_dir, graph):
    expected = [
        (band, *stats) for band, stats in plain.clustering_by_band(graph).items()
    ]
    assert_same_rows(network.approx_closure_rate(spark, data_dir), expected)


def test_sampled_closure_rate_is_within_tolerance(spark):
    rng = random.Random(3)
    edges = [
        (user_a, user_b)
        for user_a, user_b in combinations(range(300), 2)
        if rng.random() < (0.8 if user_a // 100 == user_b // 100 else 0.1)
    ]
    expected = plain.clustering_by_band(plain.build_graph(edges))
    assert max(n_wedges for _, n_wedges, _ in expected.values()) > 1_000_000
    rates = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            estimate_closure_rates(build_network(spark, edges))
        )
    }
    assert rates == {
        band: pytest.approx(stats, abs=0.01) for band, stats in expected.items()
    }


def test_long_chain_is_one_connected_component(spark):
    chain = random.Random(5).sample(range(1000), 300)
    components_df = find_connected_components(
        build_network(spark, [*pairwise(chain), (2000, 2001)])
    )
    expected = [(user, min(chain), 300) for user in chain] + [
        (2000, 2000, 2),
        (2001, 2000, 2),
    ]
    assert_same_rows(components_df, expected)


def test_hop_distances_from_explicit_origin(spark):
    edges = [(1, 3), (1, 2), (2, 4), (3, 4), (4, 5), (8, 9)]
    assert collect_sorted_rows(
        compute_hop_distances(build_network(spark, edges), origin=1)
    ) == [
        (1, 0, None),
        (2, 1, 1),
        (3, 1, 1),
        (4, 2, 2),
        (5, 3, 4),
        (8, None, None),
        (9, None, None),
    ]


def test_candidate_pairs_count_all_mutual_friends(spark, data_dir, graph, tiny_limits):
    expected = []
    for user_a, user_b in combinations(sorted(graph), 2):
        degrees = [len(graph[mutual]) for mutual in graph[user_a] & graph[user_b]]
        if len(degrees) > 1 and user_b not in graph[user_a]:
            metrics = (
                sum(1 / log(d) for d in degrees),
                sum(1 / d for d in degrees),
                min(degrees),
            )
            expected.append(
                (
                    user_a,
                    user_b,
                    len(graph[user_a]),
                    len(graph[user_b]),
                    len(degrees),
                    *metrics,
                )
            )
    edges_df = load(spark, data_dir, "friend_links")
    assert_same_rows(find_candidate_pairs(Network.from_links(edges_df)), expected)
