"""Partition sets into blocks and search candidate block pairs (tiles) for links.

`members` has one row per distinct set that may have a match: a unique `node`, its number of
`copies`, and its profile columns. Sets are bucketed by `home`, and small buckets are grouped by
the coarser `district` key. Searches do not return pairs. For each linked node in a tile, they
return the `root` of its component and its number of linked documents (`links`) within that tile.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlex.llm.arrays import Ragged, lengths_to_offsets
from kithlex.llm.similarity.occurrence import InvertedIndex
from kithlex.llm.similarity.threshold import Threshold
from kithlex.llm.tasks import map_partitions, materialize
from kithlex.operators.skew import HotKeys, spread

# Each set adds one unit of load to its block, plus one more per this many shingles.
_SHINGLES_PER_LOAD_UNIT = 1024

# Rounds of random blocking in the first pass over a large cluster, at 1/8 the usual block size.
_SAMPLING_ROUNDS = 3

# A bucket's blocks are grouped into bundles of about this size, each paired separately.
_BUNDLE_SIZE = 1024


def small_bucket_limit(block_size: int) -> int:
    """Return the maximum load at which a bucket shares a block. A family must exceed this size."""
    return block_size // 8


def search_large_clusters(
    members: DataFrame, threshold: Threshold, block_size: int
) -> DataFrame | None:
    """Sample links in large near-duplicate clusters in linear time; `None` if no cluster is large.

    Small, overlapping random blocks are enough to connect nearly all of a cluster.
    """
    bucketed = members.withColumn(
        "home", F.explode(F.slice("shared", F.col("home_at") + 1, _SAMPLING_ROUNDS))
    )
    buckets = _compute_bucket_stats(bucketed, max(block_size // 8, 2)).where(
        F.col("load") > block_size
    )
    large_buckets, metrics = materialize(buckets, most=F.max("load"))
    if not metrics["most"]:
        return None
    blocks = _collect_blocks(_assign_blocks(bucketed, large_buckets, metrics["most"]))
    no_queries = F.lit(None).cast(blocks.schema["sets"].dataType)
    return _search(blocks.select("sets", no_queries.alias("queries")), threshold)


def search_all(members: DataFrame, threshold: Threshold, block_size: int) -> DataFrame:
    """Find all links except those between members of the same `family`."""
    members = members.withColumn(
        "home", F.coalesce("family", F.get("shared", "home_at"))
    )
    buckets, metrics = materialize(
        _compute_bucket_stats(members, block_size), most=F.max("load")
    )
    assignments = _assign_blocks(
        members, _with_shared_blocks(buckets, block_size), metrics["most"] or 0
    )
    bundle = F.xxhash64(
        "home", F.pmod("block", F.ceil(F.col("n_parts") / _BUNDLE_SIZE))
    )
    assignments = assignments.withColumn("bundle", F.coalesce("shared_block", bundle))
    assignments, _ = materialize(
        assignments.withColumn("block", F.coalesce("shared_block", "block"))
    )
    blocks = _collect_blocks(assignments)
    tiles = (
        _candidate_block_pairs(assignments)
        .join(blocks, "block")
        .join(blocks.toDF("query_block", "queries"), "query_block")
        .withColumn(
            "queries", F.when(F.col("block") != F.col("query_block"), F.col("queries"))
        )
    )
    return _search(spread(tiles, "block", "query_block"), threshold)


def _compute_bucket_stats(members: DataFrame, block_size: int) -> DataFrame:
    load = F.sum(F.expr(f"1 + size DIV {_SHINGLES_PER_LOAD_UNIT}")).alias("load")
    coarse_key = F.min(F.get("shared", "district_at")).alias("district")
    return members.groupBy("home").agg(
        load, F.ceil(load / block_size).alias("n_parts"), coarse_key
    )


def _with_shared_blocks(buckets: DataFrame, block_size: int) -> DataFrame:
    """Pack small buckets into blocks by `district`, so a cluster's outliers query it together."""
    is_small = F.col("load") <= small_bucket_limit(block_size)
    total_loads = (
        buckets.where(is_small).groupBy("district").agg(F.sum("load").alias("total"))
    )
    block_idx = F.pmod(F.xxhash64("home"), F.ceil(F.col("total") / block_size))
    return (
        HotKeys.find(buckets, ["district"], above=block_size)
        .join(buckets, total_loads, ["district"], "left")
        .withColumn(
            "shared_block", F.when(is_small, F.xxhash64("district", -1 - block_idx))
        )
    )


def _assign_blocks(members: DataFrame, buckets: DataFrame, max_load: int) -> DataFrame:
    """Join members to `buckets` and assign each to a `block` within its bucket."""
    hot_buckets = HotKeys.find(buckets, ["home"], load="load", at_most=max_load)
    block = F.xxhash64("home", F.pmod(F.xxhash64("node", "home"), "n_parts"))
    return hot_buckets.join(members, buckets, ["home"]).withColumn("block", block)


def _collect_blocks(assignments: DataFrame) -> DataFrame:
    sets = F.collect_list(F.struct("node", "copies", "size", "shared")).alias("sets")
    return spread(assignments, "block").groupBy("block").agg(sets)


def _candidate_block_pairs(assignments: DataFrame) -> DataFrame:
    """Return the (`block`, `query_block`) pairs with overlapping prefixes, including self-pairs.

    Each shingle's blocks are grouped by bundle, so pairs within a family are never generated.
    """
    postings = (
        assignments.withColumn("shingle", F.explode(F.slice("shared", 1, "n_prefix")))
        .groupBy("shingle", "family", "bundle", "block")
        .count()
        .groupBy("shingle", "family", "bundle")
        .agg(F.sort_array(F.collect_list("block")), F.sum("count"))
    )
    other_postings = postings.toDF(
        "shingle", "other_family", "other_bundle", "others", "n_others"
    )
    return (
        postings.toDF("shingle", "family", "bundle", "blocks", "n_sets")
        .join(other_postings, "shingle")
        .where(
            "bundle < other_bundle OR (bundle = other_bundle AND least(n_sets, n_others) > 1)"
        )
        .where("coalesce(family != other_family, true)")
        .select("blocks", "others")
        .distinct()
        .withColumn("one", F.explode("blocks"))
        .withColumn("other", F.explode("others"))
        .selectExpr("least(one, other) AS block", "greatest(one, other) AS query_block")
        .distinct()
    )


class _Block(NamedTuple):
    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    sets: Ragged


def _search(tiles: DataFrame, threshold: Threshold) -> DataFrame:
    search = partial(_search_tiles, threshold=threshold)
    return map_partitions(
        tiles.select("sets", "queries"), search, "node long, root long, links long"
    )


def _search_tiles(
    batches: Iterable[pa.RecordBatch], threshold: Threshold
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = zip(_unpack_blocks(batch["sets"]), _unpack_blocks(batch["queries"]))
        results = np.hstack([_search_tile(*tile, threshold) for tile in tiles])
        yield pa.record_batch(list(results), ["node", "root", "links"])


def _unpack_blocks(column: pa.ListArray) -> Iterator[_Block]:
    *scalars, shared = column.flatten().flatten()
    scalars = [values.to_numpy() for values in scalars]
    shingles = shared.flatten().to_numpy()
    offsets = lengths_to_offsets(shared.value_lengths().to_numpy())
    block_offsets = lengths_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    ).tolist()
    for start, stop in zip(block_offsets, block_offsets[1:]):
        sets = Ragged(
            shingles[offsets[start] : offsets[stop]],
            offsets[start : stop + 1] - offsets[start],
        )
        yield _Block(*(values[start:stop] for values in scalars), sets)


def _search_tile(block: _Block, queries: _Block, threshold: Threshold) -> np.ndarray:
    """Match each query against the block. Without queries, match each set against earlier ones."""
    index = InvertedIndex(block.sets, block.sizes, threshold)
    nodes = np.append(block.nodes, queries.nodes)
    copies = np.append(block.copies, queries.copies)
    roots = nodes.copy()
    link_counts = np.zeros(len(nodes), np.int64)
    probe_block, start = (
        (queries, len(block.nodes)) if len(queries.nodes) else (block, 0)
    )
    for query_idx, (shingles, size) in enumerate(
        zip(probe_block.sets, probe_block.sizes.tolist()), start
    ):
        matches = index.partners(shingles, size, stop=query_idx)
        if len(matches):
            link_counts[query_idx] += copies[matches].sum()
            link_counts[matches] += copies[query_idx]
            roots_to_merge = np.append(roots[matches], roots[query_idx])
            roots[(roots[:, None] == roots_to_merge).any(axis=1)] = roots_to_merge.min()
    return np.array([nodes, roots, link_counts])[:, link_counts > 0]
