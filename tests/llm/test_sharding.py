"""Tests for key distribution, rebalancing and slot assignment in the weighted hash tree."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kithlex.llm import queries, sharding
from kithlex.llm.sharding import Shard, ShardTree
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_ids,
    generate_text,
    read_sample_rows,
)
from tests.support import (
    assert_same_rows,
    configured,
    collect_sorted_rows,
    get_sample_data_dir,
)

KEYS = np.arange(120_000, dtype=np.uint64)
UNBALANCED_TREE = ShardTree(
    [
        Shard(0, "east", "a", 1, 1),
        Shard(1, "east", "a", 3, 3),
        Shard(2, "east", "b", 2, 4),
        Shard(3, "west", "a", 0, 2),
        Shard(4, "west", "a", 4, 4),
        Shard(5, "north", "a", 1, 1),
        Shard(6, "north", "b", 1, 1),
    ]
)


def get_shard_moves(before, after):
    return {
        (old, new)
        for old, new in zip(before.place(KEYS), after.place(KEYS))
        if old != new
    }


def assert_contiguous_slots(shards_and_slots):
    slots_by_shard = defaultdict(list)
    for shard, slot in shards_and_slots:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_key_distribution_matches_shard_weights():
    fractions = np.bincount(UNBALANCED_TREE.place(KEYS)) / len(KEYS)
    assert fractions == pytest.approx(
        [shard.weight / 12 for shard in UNBALANCED_TREE.shards], rel=0.04
    )


@pytest.mark.parametrize("n_shards", [1, 3, 4, 8, 23, 24])
def test_adding_shard_rebalances_keys_only_to_new_shard(n_shards):
    expanded_tree = ShardTree.uniform(n_shards + 1)
    assert {
        new for _, new in get_shard_moves(ShardTree.uniform(n_shards), expanded_tree)
    } == {n_shards}
    assert np.bincount(expanded_tree.place(KEYS)) == pytest.approx(
        len(KEYS) / (n_shards + 1), rel=0.06
    )


def test_draining_shard_moves_only_its_own_keys():
    assert {
        old
        for old, _ in get_shard_moves(
            UNBALANCED_TREE, UNBALANCED_TREE.reweighted({1: 0})
        )
    } == {1}


def test_adding_capacity_moves_keys_only_into_that_region():
    moves = get_shard_moves(UNBALANCED_TREE, UNBALANCED_TREE.reweighted({5: 6}))
    assert (4, 5) in moves and {new for _, new in moves} <= {5, 6}


def test_placement_is_independent_of_shard_order():
    assert not get_shard_moves(UNBALANCED_TREE, ShardTree(UNBALANCED_TREE.shards[::-1]))


@pytest.mark.parametrize(
    "shards",
    [[], [Shard(0, "r", "a", 0)], [Shard(0, "r", "a", 2)], [Shard(0, "r", "a")] * 2],
)
def test_rejects_invalid_trees(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)


def test_edge_case_rows_get_same_slots_regardless_of_partitioning(spark):
    rows = (
        with_ids([*EDGE_CASE_TEXTS, generate_text(1, 200_000)])
        + [(None, "no id"), (7, "again")] * 40
    )
    docs_df = documents(spark, rows).withColumn(
        "a.map", F.create_map(F.lit("of"), "doc_id")
    )
    sharded_df = sharding.assign_shards(
        docs_df.withColumn("Slot", F.lit("replaced")), UNBALANCED_TREE
    )
    actual = collect_sorted_rows(sharded_df)
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    assert [row[:-2] for row in actual] == collect_sorted_rows(docs_df)
    assert len({(row[0], row[-2]) for row in actual}) == len({row[0] for row in rows})
    assert_contiguous_slots(row[-2:] for row in actual)
    with configured(spark, {"spark.sql.shuffle.partitions": "19"}):
        assert (
            collect_sorted_rows(
                sharding.assign_shards(docs_df.repartition(5), UNBALANCED_TREE)
            )
            == actual
        )


def test_shards_are_written_in_slot_order(spark, tmp_path):
    docs_df = documents(spark, with_ids(map(str, range(500))), clashing=False)
    sharding.write_shards(
        sharding.assign_shards(docs_df, ShardTree.uniform(3)), str(tmp_path / "out")
    )
    shard_files = [
        sorted(tmp_path.glob(f"out/shard={shard}/part-*")) for shard in range(3)
    ]
    shard_slots = [
        [n for path in paths for n in pq.read_table(path)["slot"].to_pylist()]
        for paths in shard_files
    ]
    assert sum(map(len, shard_slots)) == 500 and all(
        slots == list(range(len(slots))) for slots in shard_slots
    )


def test_empty_table(spark):
    assert (
        collect_sorted_rows(
            sharding.assign_shards(documents(spark, []), UNBALANCED_TREE)
        )
        == []
    )


def test_query_satisfies_key_sharding_invariants(spark):
    actual = collect_sorted_rows(
        queries.document_shards(spark, get_sample_data_dir("sf0.01"))
    )
    rows = read_sample_rows("documents", "doc_id", "text", scale="sf0.01")
    expected = (
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "key")
        for doc_id, text in rows
    )
    assert_same_rows((row[:4] for row in actual), expected)
    assert_contiguous_slots(row[4:6] for row in actual)
    assert {row[4] for row in actual} == set(range(24))
    assert {row[6] for row in actual if row[6] != row[4]} == {24}
