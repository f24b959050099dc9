"""Scalability tests: shuffle volume and task size stay bounded without changing results."""

import random
import re
from collections import Counter
from itertools import combinations
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from kithlex.incremental import recommendations
from kithlex.jobs import words as word_jobs
from kithlex.models import neighbours, topics
from kithlex.models.embeddings import embed
from kithlex.models.genres import predict_genres
from kithlex.operators.friends.network import Network
from kithlex.operators.friends.pairs import find_candidate_pairs
from kithlex.operators.graph import districts
from kithlex.operators.graph.cohesion import ITERATIONS_PER_JOB, compute_core_numbers
from kithlex.operators.graph.personal_walks import rank_by_random_walk
from kithlex.operators.graph.reach import REACH_SKETCH_BITS, estimate_hop_reach
from kithlex.operators.words import context, profiles
from kithlex.plans.words import word_count_by_dataset
from kithlex.sources.text import read_corpus
from kithlex.storage import scratch
from kithlex.storage.scratch import materialize
from kithlex.storage.store import Store
from tests import plain
from tests.support import (
    assert_same_rows,
    at,
    configured,
    create_df,
    collect_sorted_rows,
    scratch_sizes,
    write_tables,
)

# Disable auto-broadcast so Spark plans joins as if both sides were large.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Lower the limits so a small corpus has rare words and a file too large for one task.
LOW_LIMITS_CONF = {
    "spark.kithlex.broadcastRows": "20",
    "spark.kithlex.textPerTask": "400",
}


def build_network(spark, links):
    return Network.from_links(create_df(spark, "friend_links", links))


def test_vectors_are_not_shuffled_per_probed_cell(spark):
    links = [(user, (user + step) % 150) for user in range(150) for step in (1, 7)]
    network = build_network(spark, links)
    graph = plain.build_graph(links)
    vectors = materialize(embed(network, 8))
    with mock.patch.object(neighbours, "spread", wraps=neighbours.spread) as spread_spy:
        recs = collect_sorted_rows(
            neighbours.find_nearest_non_friends(network, vectors, 3, tile_size=4)
        )
    assert max(call.args[0].count() for call in spread_spy.call_args_list) == 150
    points = np.array([row[2] for row in collect_sorted_rows(vectors)])
    for user, cosines in enumerate(points @ points.T):
        non_friends = sorted(
            graph.keys() - graph[user] - {user}, key=lambda other: -cosines[other]
        )
        assert [row[2] for row in recs if row[0] == user] == non_friends[:3]


def generate_corpus() -> list[tuple]:
    """Generate synthetic text lines for 40 short files and one long file."""
    rng = random.Random(5)
    words = [f"w{number}" for number in range(120)]
    line_keys = [
        (f"{n}.txt", line_no) for n in range(41) for line_no in range(3 if n else 40)
    ]
    return [(*key, " ".join(rng.choices(words, k=12))) for key in line_keys]


def run_and_capture_plans(spark, job) -> tuple[list[tuple], list[str]]:
    """Run a job and return its rows and physical plans: one per scratch table, then the result's."""
    plans, original_write = [], scratch._write

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    def capture_and_write(df, path, **metrics):
        return original_write(capture_plan(df), path, **metrics)

    with configured(spark, NO_BROADCAST_CONF), mock.patch.object(
        scratch, "_write", capture_and_write
    ):
        return collect_sorted_rows(capture_plan(job())), plans


def test_topic_iteration_shuffles_only_rare_word_counts(spark, monkeypatch):
    monkeypatch.setattr(topics, "PASSES", 2)
    lines = create_df(spark, "book_lines", generate_corpus())
    mixtures, plans = run_and_capture_plans(
        spark, lambda: topics.infer_dataset_topics(lines, 2)
    )
    assert not any("SortMergeJoin [word" in plan for plan in plans)
    assert sum("BroadcastHashJoin [code" in plan for plan in plans) == 3
    with configured(spark, LOW_LIMITS_CONF):
        assert_same_rows(topics.infer_dataset_topics(lines, 2), mixtures)


def test_pair_counts_are_not_shuffled_for_last_mutual_friend_lookup(spark):
    rng = random.Random(6)
    links = [pair for pair in combinations(range(40), 2) if rng.random() < 0.2]
    network = build_network(spark, links)
    graph = plain.build_graph(links)
    pairs, plans = run_and_capture_plans(spark, lambda: find_candidate_pairs(network))
    post_aggregation_plan = plans[-1].partition("HashAggregate")[0]
    assert post_aggregation_plan.count("Exchange") == 1
    assert [row[:5] for row in pairs] == [
        (a, b, len(graph[a]), len(graph[b]), len(graph[a] & graph[b]))
        for a, b in combinations(sorted(graph), 2)
        if b not in graph[a] and len(graph[a] & graph[b]) > 1
    ]


def test_random_walk_is_stored_as_one_row_between_steps(spark):
    network = build_network(spark, [(a, b) for a in range(40) for b in range(40, 80)])
    with scratch_sizes() as sizes:
        recs = collect_sorted_rows(
            rank_by_random_walk(network, [0, 40], k=2, tolerance=2e-4)
        )
    assert [row[:3] for row in recs] == [(0, 1, 1), (0, 2, 2), (40, 1, 41), (40, 2, 42)]
    assert sizes.count(2) > 2


def test_distinctive_words_shuffles_only_rare_word_counts(spark):
    lines = create_df(spark, "book_lines", generate_corpus())
    top_words, plans = run_and_capture_plans(
        spark, lambda: profiles.distinctive_words(lines)
    )
    assert "hashpartitioning(word" not in plans[-1]
    with configured(spark, LOW_LIMITS_CONF):
        assert_same_rows(profiles.distinctive_words(lines), top_words)


def test_frequent_words_are_encoded_without_shuffle(spark):
    lines = create_df(spark, "book_lines", generate_corpus())
    related, plans = run_and_capture_plans(spark, lambda: context.related_words(lines))
    assert not any("SortMergeJoin [word" in plan for plan in plans)
    with configured(spark, LOW_LIMITS_CONF):
        assert_same_rows(context.related_words(lines), related)


def test_vectors_are_summed_after_shuffle_with_partial_sums_for_hubs(spark):
    links = [
        link for spoke in range(1, 40) for link in ((0, spoke), (spoke, spoke + 1))
    ]
    network = build_network(spark, links)
    vectors, plans = run_and_capture_plans(spark, lambda: embed(network, 4))
    assert not re.search(r"Exchange.*\n.*partial_sum", plans[-1])
    with configured(spark, {"spark.kithlex.hotKeyRows": "12"}):
        with_hub = collect_sorted_rows(embed(build_network(spark, links), 4))
    assert [row[:2] for row in with_hub] == [row[:2] for row in vectors]
    assert np.allclose(
        [row[2] for row in with_hub], [row[2] for row in vectors], atol=1e-6
    )


def test_genre_training_does_not_shuffle_frequent_word_counts(spark):
    lines = create_df(spark, "book_lines", generate_corpus())
    labels = create_df(
        spark, "book_genres", [(f"{n}.txt", "abc"[n % 3]) for n in range(30)]
    )
    genres, plans = run_and_capture_plans(spark, lambda: predict_genres(lines, labels))
    assert "hashpartitioning(word" not in plans[-1]
    with configured(spark, LOW_LIMITS_CONF):
        assert_same_rows(predict_genres(lines, labels), genres)


def test_inverted_index_shuffles_only_large_file_postings(spark):
    lines = create_df(spark, "book_lines", generate_corpus())
    index, plans = run_and_capture_plans(
        spark, lambda: context.inverted_index(lines, block_size=2)
    )
    assert "hashpartitioning(word" not in plans[-1]
    with configured(spark, LOW_LIMITS_CONF):
        assert_same_rows(context.inverted_index(lines, block_size=2), index)
        single_word_lines = create_df(
            spark, "book_lines", [("big", n, "a a") for n in range(125)]
        )
        blocks = collect_sorted_rows(
            context.inverted_index(single_word_lines, block_size=50)
        )
    assert [row[2:4] for row in blocks] == [(1, 50), (2, 50), (3, 25)]
    assert ",".join(row[4] for row in blocks) == ",".join(map(str, range(125)))


def test_later_core_number_iterations_skip_converged_users(spark):
    band_links = [(user, user + step) for user in range(14) for step in range(1, 5)]
    clique_links = [
        pair for n in range(100, 700, 6) for pair in combinations(range(n, n + 6), 2)
    ]
    with mock.patch.object(
        Network, "send", autospec=True, side_effect=Network.send
    ) as send_spy:
        actual = collect_sorted_rows(
            compute_core_numbers(build_network(spark, band_links + clique_links))
        )
    assert send_spy.call_count == ITERATIONS_PER_JOB
    assert {row[0]: row[2] for row in actual} == plain.core_numbers(
        plain.build_graph(band_links + clique_links)
    )


@pytest.mark.parametrize(("n_paths", "n_searches"), [(1, 0), (6, 1)])
def test_refresh_searches_neighbourhood_only_if_few_lists_change(
    spark, tmp_path, n_paths, n_searches
):
    starts = range(0, 10 * n_paths, 10)
    links = [(start + step, start + step + 1) for start in starts for step in (0, 1)]
    store = Store(spark, str(tmp_path))
    recommendations.bootstrap_recommendations(
        store, create_df(spark, "friend_links", links)
    )
    events = create_df(spark, "friend_events", [(1, 2, 3, "add", at(1), at(1))])
    with mock.patch.object(Network, "around", wraps=Network.around) as around_spy:
        recommendations.refresh(store, events)
    assert around_spy.call_count == n_searches
    endpoint_recs = {
        start + end: str(start + 2 - end) for start in starts for end in (0, 2)
    }
    assert dict(
        collect_sorted_rows(store.read(recommendations.RECOMMENDATIONS))
    ) == endpoint_recs | {1: "3", 3: "1"}


def test_dataset_size_partitions_scale_with_text_volume(spark):
    rows = [(f"{n}.txt", 1, "one two two".ljust(19)) for n in range(800)]
    lines = create_df(spark, "book_lines", rows)
    with configured(spark, LOW_LIMITS_CONF):
        sizes, plans = run_and_capture_plans(
            spark, lambda: profiles.compute_dataset_sizes(lines)
        )
    assert re.search(r"hashpartitioning\(dataset#\d+, 40\)", plans[-1])
    assert [row[1:] for row in sizes] == [(1, 19, 3, 2, 1)] * 800


def test_word_count_by_dataset_bounds_partition_size(spark, tmp_path):
    rows = [
        *generate_corpus(),
        *((f"x{n}", 1, "a b c d e f g h  a") for n in range(900)),
        ("x0", 2, None),
    ]
    with configured(spark, LOW_LIMITS_CONF):
        counts = word_count_by_dataset(spark, write_tables(tmp_path, book_lines=rows))
        actual = collect_sorted_rows(counts.select("*", F.spark_partition_id()))
    expected = Counter(
        (name, word) for name, _, line in rows if line for word in line.split(" ")
    )
    assert [row[:3] for row in actual] == sorted(
        (*key, n) for key, n in expected.items()
    )
    assert max(Counter(row[3] for row in actual).values()) < len(actual) / 15


def test_small_files_do_not_inflate_task_count(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    for number in range(64 * cores):
        (input_dir / f"{number}.txt").write_text("word")

    def count_tasks(*_):
        return read_corpus(spark, str(input_dir)).rdd.getNumPartitions()

    with mock.patch.object(word_jobs, "write_table", count_tasks):
        assert (
            word_jobs.write_engine_counts(spark, str(input_dir), str(tmp_path / "out"))
            == cores
        )
    assert count_tasks() == 2 * cores


# Lower the limit so a 600-user network is too large for one task.
LOW_SKETCH_LIMIT_CONF = {"spark.kithlex.sketchesPerTask": "600"}


def generate_linked_communities() -> list[tuple]:
    """Generate 60 cliques of 10 users with sparse IDs, plus random links between them."""
    rng = random.Random(7)
    users = rng.sample(range(-(2**61), 2**61), 600)
    clique_links = [
        pair for offset in range(60) for pair in combinations(users[offset::60], 2)
    ]
    return clique_links + [tuple(rng.sample(users, 2)) for _ in users]


def get_shuffle_write_bytes(plan) -> int:
    """Return the total shuffle bytes written by an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return get_shuffle_write_bytes(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return get_shuffle_write_bytes(plan.plan())
    node_bytes = (
        plan.longMetric("shuffleBytesWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    children = plan.children()
    return node_bytes + sum(
        get_shuffle_write_bytes(children.apply(n)) for n in range(children.size())
    )


def test_hop_reach_does_not_shuffle_one_sketch_per_friendship(spark):
    links = generate_linked_communities()
    network = build_network(spark, links)
    graph = plain.build_graph(links)
    with configured(spark, LOW_SKETCH_LIMIT_CONF):
        reach = estimate_hop_reach(network)
        rows = sorted(reach.collect())
    assert (
        0
        < get_shuffle_write_bytes(reach._jdf.queryExecution().executedPlan())
        < 300 * network.n_arcs
    )
    assert [row[:2] for row in rows] == [
        (user, n) for user in sorted(graph) for n in (2, 3, 4)
    ]
    for user, hops, estimate in rows:
        exact = sum(
            0 < distance <= hops
            for distance in plain.shortest_path_lengths(graph, user).values()
        )
        assert estimate == pytest.approx(exact, rel=0.1, abs=2)


@pytest.mark.parametrize("hot_key_rows", [100, 1000], ids=["hubs", "no-hubs"])
def test_partitioned_exchange_merges_sketches_losslessly(
    spark, monkeypatch, hot_key_rows
):
    monkeypatch.setattr(districts, "SKETCHES_PER_BATCH", 50)
    links = generate_linked_communities()
    users = sorted(plain.build_graph(links))
    links += [(hub, spoke) for hub in (0, 1) for spoke in users[hub::5]]
    links += [(0, 1), (2, 3), (users[2], 10), *((n, n + 1) for n in range(10, 20))]
    graph = plain.build_graph(links)
    distances = {user: plain.shortest_path_lengths(graph, user) for user in graph}
    reachable_pairs = [
        (user, other)
        for user in graph
        for other, distance in distances[user].items()
        if distance <= 3
    ]
    expected = create_df(spark, "user_id long, other long", reachable_pairs).groupBy(
        "user_id"
    )
    expected = expected.agg(
        F.hll_sketch_agg("other", REACH_SKETCH_BITS).alias("sketch")
    )
    # Union each sketch with itself so the estimate depends only on its contents.
    estimate_expr = "hll_sketch_estimate(hll_union(sketch, sketch))"
    n_registers = 1 << REACH_SKETCH_BITS
    registers_expr = (
        f"if(length(sketch) > {n_registers}, substr(sketch, -{n_registers}), NULL)"
    )
    with configured(
        spark, {**LOW_SKETCH_LIMIT_CONF, "spark.kithlex.hotKeyRows": str(hot_key_rows)}
    ):
        network = build_network(spark, links)
        assert len(network.hubs.loads) == (2 if hot_key_rows == 100 else 0)
        exchange = districts.PartitionedExchange(network, REACH_SKETCH_BITS)
        state = exchange.first_sketches().withColumn("mark", -F.col("user_id"))
        merged = exchange.merge_friends(exchange.merge_friends(state))
        actual = collect_sorted_rows(
            merged.selectExpr("user_id", "mark", estimate_expr, registers_expr)
        )
    assert actual == collect_sorted_rows(
        expected.selectExpr("user_id", "-user_id", estimate_expr, registers_expr)
    )
