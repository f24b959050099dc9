"""Operators on adjacency lists: rows of `user_id` and an array of `friends`.

Lists are used as is. They are never merged, symmetrized or deduplicated, and an entry in either
direction makes two users friends. `audit_adjacency` finds the lists where this affects the
results.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlex.functions.ids import PAIR_COLUMNS, explode_both_directions, ordered_pair
from kithlex.operators.friends import DEFAULT_TOP_K
from kithlex.operators.friends.results import (
    Users,
    collect_recommendation_lists,
    resolve_user_ids,
)
from kithlex.operators.partners import Lists, best_partners
from kithlex.operators.skew import skew_join, spread
from kithlex.settings import task_count
from kithlex.storage.scratch import materialize

# Pairs are generated in tiles. A tile with at most this many positions per side is not split.
TILE_SIZE = 256

# Each stage splits each side of a tile into at most this many parts.
_SPLITS_PER_STAGE = 16


def _drop_nulls(adjacency: DataFrame) -> DataFrame:
    return adjacency.dropna(subset=["user_id", "friends"]).selectExpr(
        "user_id", "array_compact(friends) AS friends"
    )


def filter_lists_for_users(adjacency: DataFrame, users: DataFrame) -> DataFrame:
    """Keep the lists that contain or belong to a `user_id` in `users`.

    No other list affects the results for these users.
    """
    lists = _drop_nulls(adjacency).withColumn(
        "list_id", F.xxhash64("user_id", "friends")
    )
    list_users = lists.selectExpr(
        "list_id", "explode(array_append(friends, user_id)) AS user_id"
    )
    matched_list_ids = materialize(
        list_users.join(users, "user_id", "left_semi").select("list_id").distinct()
    )
    return lists.join(matched_list_ids, "list_id", "left_semi").drop("list_id")


def explode_friend_lists(adjacency: DataFrame) -> DataFrame:
    """Return one row of `user_id` and `friend_id` per list entry."""
    return adjacency.selectExpr("user_id", "explode(friends) AS friend_id").dropna()


def get_direct_edges(adjacency: DataFrame) -> DataFrame:
    """Return distinct undirected edges with `n_listings`, the number of list entries for each."""
    pairs = explode_friend_lists(adjacency).select(
        *ordered_pair("user_id", "friend_id")
    )
    return pairs.groupBy(PAIR_COLUMNS).agg(F.count("*").alias("n_listings"))


def generate_wedges(adjacency: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Return `via_id`, `user_a` and `user_b` for each pair of positions in the list of `via_id`.

    The output is quadratic in list length. To avoid skew from hubs, the triangular matrix of
    position pairs is split into tiles that are distributed across all tasks.
    """
    return _generate_position_pairs(
        _drop_nulls(adjacency).toDF("via_id", "friends"), "via_id", tile_size
    )


def _generate_position_pairs(
    lists: DataFrame, passthrough_col: str, tile_size: int
) -> DataFrame:
    """Generate all pairs of entries within each list, retaining `passthrough_col`.

    Tiles are split in stages with a shuffle after each, so no task writes many copies of a list.
    """
    tiles = lists.where("size(friends) > 1").selectExpr(
        passthrough_col, "friends AS earlier", "if(false, friends, NULL) AS later"
    )
    max_tiles = 1 / 2
    while max_tiles < 4 * task_count(lists.sparkSession):
        tiles = spread(_split_tiles(tiles, passthrough_col, tile_size))
        max_tiles = max_tiles * _SPLITS_PER_STAGE**2
    partners_sql = "coalesce(later, slice(earlier, position + 2, size(earlier)))"
    return (
        tiles.selectExpr("*", "posexplode_outer(earlier) AS (position, one)")
        .selectExpr(passthrough_col, "one", f"explode({partners_sql}) AS other")
        .select(passthrough_col, *ordered_pair("one", "other"))
    )


def _split_tiles(tiles: DataFrame, passthrough_col: str, tile_size: int) -> DataFrame:
    """Split each tile into smaller tiles.

    A tile pairs `earlier` with `later`, or `earlier` with itself if `later` is null.
    """
    step_sql = f"int(greatest({tile_size}, ceil(greatest(size(earlier), size(columns)) / {_SPLITS_PER_STAGE})))"
    return (
        tiles.selectExpr("*", "later IS NULL AS own", "nvl(later, earlier) AS columns")
        .selectExpr("*", f"{step_sql} AS step")
        .selectExpr("*", "explode(sequence(1, size(earlier), step)) AS top")
        .selectExpr(
            "*", "explode(sequence(if(own, top, 1), size(columns), step)) AS side"
        )
        .selectExpr(
            passthrough_col,
            "slice(earlier, top, step) AS earlier",
            "if(own AND side = top, NULL, slice(columns, side, step)) AS later",
        )
    )


def aggregate_pair_evidence(adjacency: DataFrame) -> DataFrame:
    """Return `mutual_count` and `is_direct` for pairs that share a list or have a direct edge.

    The counts match aggregating `generate_wedges`, but identical lists are expanded only once.
    """
    distinct_lists = (
        _drop_nulls(adjacency).groupBy("friends").agg(F.count("*").alias("copies"))
    )
    direct_edges = explode_friend_lists(adjacency).select(
        *ordered_pair("user_id", "friend_id")
    )
    return (
        _generate_position_pairs(distinct_lists, "copies", TILE_SIZE)
        .unionByName(direct_edges.withColumn("copies", F.lit(0)))
        .groupBy(PAIR_COLUMNS)
        .agg(
            F.expr("sum(copies) AS mutual_count"),
            F.expr("bool_or(copies = 0) AS is_direct"),
        )
    )


def mutual_friend_counts(adjacency: DataFrame) -> DataFrame:
    """Return `mutual_count` for pairs that share a list and are not already friends."""
    return aggregate_pair_evidence(adjacency).where("NOT is_direct").drop("is_direct")


def candidates(adjacency: DataFrame, users: Users) -> DataFrame:
    """Return `user_id`, `candidate_id` and `mutual_count` for every candidate of `users`.

    Matches `mutual_friend_counts` for these users, but the cost scales with their candidates only.
    Each pair yields a recommendation in both directions, so the self-pair formed by a duplicated
    id appears twice.
    """
    target_users = resolve_user_ids(adjacency.sparkSession, users)
    lists = filter_lists_for_users(adjacency, target_users).where("size(friends) > 0")
    lists = materialize(lists.withColumn("list_id", F.monotonically_increasing_id()))
    offsets_sql = f"explode(sequence(0, length - 1, {TILE_SIZE})) AS top"
    sized_lists = lists.selectExpr("list_id", "size(friends) AS length", "friends")
    entries = sized_lists.selectExpr(
        "list_id", "length", "posexplode(friends) AS (seat, user_id)"
    )
    chunk_lookups = spread(
        entries.join(target_users, "user_id", "left_semi")
    ).selectExpr("*", offsets_sql)
    chunks = sized_lists.selectExpr("*", offsets_sql).selectExpr(
        "list_id", "top", f"slice(friends, top + 1, {TILE_SIZE}) AS chunk"
    )
    key_cols = ("user_id", "candidate_id")
    direct_edges = explode_friend_lists(lists).select(
        explode_both_directions("user_id", "friend_id", names=key_cols)
    )
    return (
        skew_join(chunk_lookups, chunks.hint("merge"), ["list_id", "top"])
        .selectExpr("*", "posexplode(chunk) AS (place, candidate_id)")
        .where("top + place != seat")
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("n"), F.expr("if(user_id = candidate_id, 2, 1) AS times")
        )
        .join(direct_edges, list(key_cols), "left_anti")
        .selectExpr(
            *key_cols, "explode(array_repeat(n DIV times, times)) AS mutual_count"
        )
    )


def recommend(
    adjacency: DataFrame,
    k: int = DEFAULT_TOP_K,
    users: Users | None = None,
    sizes: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return `user_id` and a `recommendations` array of each user's top `k` candidates.

    Candidates are ranked by mutual-friend count descending, then by id. Users with no candidates
    are omitted. `users` restricts the output to those users without changing their results.
    If `adjacency` is already materialized, pass its `Lists.sizes` metrics as `sizes` to avoid
    materializing it again.
    """
    member_filter = None
    if users is not None:
        target_users = resolve_user_ids(adjacency.sparkSession, users)
        adjacency = filter_lists_for_users(adjacency, target_users)
        member_filter = target_users.toDF("member")
        sizes = None
    lists = Lists.from_arrays(_drop_nulls(adjacency).toDF("owner", "members"), sizes)
    # An id duplicated within a list forms a self-pair, which `strength` counts once per direction.
    # Like any pair it yields two recommendations, in this case both for the same user.
    mutual_count = F.expr("if(member = partner, strength div 2, strength)")
    ranked = best_partners(
        lists, k, order=[mutual_count.desc(), "partner"], only=member_filter
    ).selectExpr(
        "member AS user_id",
        "rank AS rec_rank",
        "explode(array_repeat(partner, if(member = partner, 2, 1))) AS candidate_id",
    )
    return collect_recommendation_lists(ranked).withColumn(
        "recommendations", F.slice("recommendations", 1, k)
    )


def audit_adjacency(adjacency: DataFrame) -> DataFrame:
    """Return the users whose lists distort mutual-friend counts, aggregated over all their rows.

    `n_lines` should be 1. `n_repeats` counts duplicate entries, `lists_self` flags a self-loop,
    and `n_one_sided` counts listed friends who do not list the user back.
    """
    pairs = (
        explode_friend_lists(adjacency)
        .groupBy(*ordered_pair("user_id", "friend_id"))
        .agg(
            F.expr("count_if(user_id <= friend_id) AS by_a"),
            F.expr("count_if(user_id > friend_id) AS by_b"),
        )
    )
    directed_pairs = pairs.selectExpr(
        "user_a = user_b AS is_self",
        "stack(2, user_a, by_a, by_b, user_b, by_b, by_a) AS (user_id, n_given, n_returned)",
    )
    lines = _drop_nulls(adjacency).selectExpr("user_id", "true AS is_line")
    return (
        directed_pairs.unionByName(lines, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            F.expr("count_if(is_line) AS n_lines"),
            F.expr("sum(greatest(n_given - 1, 0)) AS n_repeats"),
            F.expr("count_if(is_self) > 0 AS lists_self"),
            F.expr(
                "count_if(NOT is_self AND n_given > 0 AND n_returned = 0) AS n_one_sided"
            ),
        )
        .where("n_lines != 1 OR n_repeats > 0 OR lists_self OR n_one_sided > 0")
    )
