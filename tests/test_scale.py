"""Test scalability: balanced partitions, efficient query plans and no pair explosion at hubs."""

import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from kithlex.operators.friends import adjacency
from kithlex.operators.friends.adjacency import (
    mutual_friend_counts,
    recommend,
    generate_wedges,
)
from kithlex.operators.friends.network import Network
from kithlex.operators.friends.recommend import rank_by_mutual_friends
from kithlex.operators.friends.results import collect_recommendation_lists
from kithlex.operators.ranking import (
    compute_medians,
    add_running_totals,
    assign_range_slices,
    top_k,
)
from kithlex.operators.skew import HotKeys, skew_join, spread
from kithlex.plans.catalog import QUERIES
from kithlex.settings import SHORT_LIST_SIZE
from tests.support import (
    assert_same_rows,
    configured,
    create_df,
    collect_sorted_rows,
    scratch_sizes,
)

ROW_SCHEMA = "key STRING, id BIGINT, value DOUBLE"

# Force joins to shuffle across all partitions, as they do when both sides are large.
SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def skewed():
    """Return rows with many duplicate values, where one hot key accounts for half the rows."""
    rng = random.Random(11)
    keys = ["hot"] * 1000 + [f"k{rng.randrange(300)}" for _ in range(1000)]
    return [(key, row_id, float(rng.randrange(6))) for row_id, key in enumerate(keys)]


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_skew_join_distributes_hot_key_across_partitions(spark, skewed, tiny_limits):
    df = create_df(spark, ROW_SCHEMA, skewed)
    lookup_df = create_df(spark, "key STRING, name STRING", [("hot", "h"), ("k1", "k")])
    with configured(spark, SHUFFLE_JOIN_CONF):
        joined_df = skew_join(df, lookup_df, ["key"], "left")
        rows = collect_sorted_rows(joined_df.select("*", F.spark_partition_id()))
    names = {"hot": "h", "k1": "k"}
    assert_same_rows(
        [row[:-1] for row in rows], [(*row, names.get(row[0])) for row in skewed]
    )
    assert len({row[-1] for row in rows if row[0] == "hot"}) > 3


def test_only_keys_above_threshold_are_hot(spark, skewed):
    df = create_df(spark, ROW_SCHEMA, skewed)
    hot_keys = HotKeys.find(df, ["key"], above=100)
    assert collect_sorted_rows(
        df.where(hot_keys.holds(["key"])).select("key").distinct()
    ) == [("hot",)]
    assert not HotKeys.find(df, ["key"])


def test_range_slices_split_large_groups(spark, skewed):
    sizes_df = (
        assign_range_slices(create_df(spark, ROW_SCHEMA, skewed), ["key"], ["id"])
        .groupBy("_slice")
        .count()
    )
    assert max(size for _, size in collect_sorted_rows(sizes_df)) < len(skewed) / 4


def test_running_totals_continue_across_slices(spark, skewed):
    expected = []
    for key in {row[0] for row in skewed}:
        group = sorted(
            (row for row in skewed if row[0] == key), key=lambda row: -row[1]
        )
        totals = accumulate(row[2] for row in group)
        expected += [
            (*row, *running) for row, running in zip(group, enumerate(totals, 1))
        ]
    df = create_df(spark, ROW_SCHEMA, skewed)
    assert_same_rows(
        add_running_totals(df, ["key"], [F.desc("id")], n="1", total="value"), expected
    )


def test_medians_are_exact_for_all_group_sizes(spark, skewed):
    rows = [(key, row_id, value + row_id % 3 * row_id) for key, row_id, value in skewed]
    groups = {key: [row[2] for row in rows if row[0] == key] for key, _, _ in rows}
    expected = [
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    ]
    assert_same_rows(
        compute_medians(
            create_df(spark, ROW_SCHEMA, rows), ["key"], "value", "id", "median"
        ),
        expected,
    )


def test_ranking_is_exact_for_hub_with_two_billion_pairs(spark):
    hub_edges_df = spark.range(1, 65_001).selectExpr("0L AS user_id", "id AS friend_id")
    other_edges_df = create_df(
        spark, "user_id BIGINT, friend_id BIGINT", [(1, 2), (2, 60_000), (-1, 7)]
    )
    recommendations = dict(
        collect_sorted_rows(
            collect_recommendation_lists(
                rank_by_mutual_friends(
                    Network.from_links(hub_edges_df.union(other_edges_df)), k=3
                )
            )
        )
    )
    assert len(recommendations) == 65_002
    assert recommendations[1] == [60_000, 3, 4]
    assert recommendations[60_000] == [1, 3, 4]
    assert recommendations[65_000] == [1, 2, 3]
    assert (recommendations[0], recommendations[-1]) == ([-1], [0])


def test_duplicate_adjacency_lists_are_expanded_once(spark):
    duplicates_df = spark.range(3_000).selectExpr(
        "0L AS user_id", "sequence(1L, 800L) AS friends"
    )
    unique_df = create_df(
        spark, "user_id BIGINT, friends ARRAY<BIGINT>", [(0, [-3, -2, -1, 799, 800])]
    )
    assert dict(collect_sorted_rows(recommend(duplicates_df.union(unique_df), k=2)))[
        800
    ] == [799, 1]
    assert collect_sorted_rows(
        mutual_friend_counts(duplicates_df).select("mutual_count").distinct()
    ) == [(3_000,)]


@pytest.mark.parametrize("n_tasks", [8, 5000])
def test_hub_is_tiled_in_stages_and_wedges_are_balanced_across_partitions(
    spark, monkeypatch, n_tasks
):
    stages = []
    monkeypatch.setattr(adjacency, "task_count", lambda spark: n_tasks)
    monkeypatch.setattr(
        adjacency,
        "spread",
        lambda tiles_df: stages.append(tiles_df) or spread(tiles_df),
    )
    hub_df = spark.range(1).selectExpr(
        "id AS user_id", "sequence(1L, 4000L) AS friends"
    )
    pair_counts = collect_sorted_rows(
        generate_wedges(hub_df, tile_size=4).groupBy(F.spark_partition_id()).count()
    )
    assert (
        sum(n for _, n in pair_counts)
        == 4000 * 3999 // 2
        > 6 * max(n for _, n in pair_counts)
    )
    for tiles_df in stages:
        id_count = F.expr("sum(size(earlier) + size(nvl(later, array())))")
        ids_per_partition = collect_sorted_rows(
            tiles_df.groupBy(F.spark_partition_id()).agg(id_count)
        )
        assert max(n for _, n in ids_per_partition) < 40 * 4000


def test_unrelated_adjacency_lists_do_not_increase_lookup_scratch_sizes(spark):
    def measure_scratch_sizes(n_unrelated):
        unrelated_df = spark.range(100, 100 + n_unrelated).selectExpr(
            "id", "sequence(id + 1, id + 9)"
        )
        adjacency_df = create_df(
            spark,
            "user_id BIGINT, friends ARRAY<BIGINT>",
            [(1, [2, 3, 4]), (2, [4, 5])],
        )
        edges_df = adjacency_df.union(unrelated_df).selectExpr(
            "user_id AS user_a", "explode(friends) AS user_b"
        )
        user_df = create_df(spark, "user_id BIGINT", [(2,)])
        with scratch_sizes() as sizes:
            assert collect_sorted_rows(
                recommend(adjacency_df.union(unrelated_df), users=user_df)
            ) == [(2, [3])]
            ranked_df = rank_by_mutual_friends(
                Network.around(edges_df, user_df), users=user_df
            )
            assert collect_sorted_rows(ranked_df) == [(2, 1, 3, 1)]
        return sizes

    assert measure_scratch_sizes(0) == measure_scratch_sizes(5000)


@pytest.mark.parametrize("name", ["friend_top_k", "word_frequency_ranks"])
def test_results_are_unchanged_after_losing_all_shuffle_output(
    spark, data_dir, tiny_limits, name
):
    result_df = QUERIES[name](spark, data_dir)
    expected = result_df.collect()
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(result_df.collect()) == sorted(expected)


def test_top_k_applies_partial_limit_before_shuffle(spark, skewed, capsys):
    plan = get_query_plan(
        top_k(create_df(spark, ROW_SCHEMA, skewed), ["key"], ["id"], 10, "rank"), capsys
    )
    assert "row_number(), 10, Partial" in plan


@pytest.mark.parametrize(
    "short_list_size", ["3000", "50"], ids=["without hubs", "with hubs"]
)
def test_friend_pairs_are_not_shuffled(spark, data_dir, capsys, short_list_size):
    with configured(spark, {SHORT_LIST_SIZE.key: short_list_size}):
        plan = get_query_plan(QUERIES["friend_top_k"](spark, data_dir), capsys)
    assert plan.count(") Exchange") == 1
    assert "hashpartitioning(member" in plan


@pytest.mark.parametrize(
    ("name", "scanned"),
    [
        ("word_count", "struct<line:string>"),
        ("word_count_by_dataset", "struct<dataset:string,line:string>"),
        ("mutual_friend_counts", "struct<line:string>"),
        ("document_word_count", "struct<text:string>"),
        ("engine_comparison", "In(engine, [hadoop,linux,spark])"),
    ],
)
def test_plans_prune_scans_and_run_in_jvm(spark, data_dir, capsys, name, scanned):
    plan = get_query_plan(QUERIES[name](spark, data_dir), capsys)
    assert scanned in plan
    assert "partial_" in plan
    assert not any(
        node in plan for node in ("Python", "CartesianProduct", "NestedLoopJoin")
    )
