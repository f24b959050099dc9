"""Degree distribution, shortest-path distances and multi-hop reach."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithlex.operators.friends.network import Network
from kithlex.operators.graph.chains import iter_shortcut_routes
from kithlex.operators.graph.districts import choose_sketch_exchange
from kithlex.operators.skew import union_all
from kithlex.storage.scratch import IterationOutput, IterationState

# Sketches of 2**10 registers have a standard error of about 3%.
REACH_SKETCH_BITS = 10

# Depth limit for plain BFS. Beyond it, a social network consists mostly of long chains.
MAX_BFS_LEVELS = 5


def compute_degree_distribution(network: Network) -> DataFrame:
    """Return `n_users` per degree (`n_friends`) and the friend pairs they generate (`n_pairs`).

    `pair_share_from_here` is the fraction of all pairs generated by users of at least that
    degree. The unpartitioned windows process one row per distinct degree, and a graph with m
    edges has at most 2 * sqrt(m) of those.
    """
    cumulative_window = Window.orderBy(F.desc("n_friends"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.try_divide(
        F.sum("n_pairs").over(cumulative_window), F.sum("n_pairs").over(total_window)
    )
    return (
        network.degrees.groupBy("n_friends")
        .agg(F.count("*").alias("n_users"))
        .selectExpr("*", "n_users * (n_friends * (n_friends - 1) div 2) AS n_pairs")
        .withColumn("pair_share_from_here", share)
    )


def compute_hop_distances(network: Network, origin: int | None = None) -> DataFrame:
    """Return each `user_id` with its distance from `origin` (`hops`) and predecessor (`via_id`).

    The predecessor is the lowest-id friend one hop closer to the origin, which defaults to the
    highest-degree user. Both columns are null for unreachable users.
    """
    candidates = network.degrees
    if origin is not None:
        candidates = candidates.where(F.col("user_id") == origin)
    source = candidates.orderBy(F.desc("n_friends"), "user_id").limit(1)
    levels = IterationOutput(
        source.selectExpr("user_id", "0L AS hops", "bigint(NULL) AS via_id")
    )
    for _ in range(MAX_BFS_LEVELS):
        _, metrics = levels.add(
            _expand_frontier(network, levels.parts), n_new=F.count("*")
        )
        if not metrics["n_new"]:
            break
    else:
        levels.add(
            _search_with_shortcuts(network, levels.all_parts(), levels.parts[-1])
        )
    return network.degrees.select("user_id").join(levels.all_parts(), "user_id", "left")


def _search_with_shortcuts(
    network: Network, visited: DataFrame, frontier: DataFrame
) -> DataFrame:
    """Find distances beyond the BFS frontier, doubling the stride along chains each iteration."""
    visited_ids = visited.selectExpr("user_id AS friend_id")
    remaining_arcs = network.hubs.join(
        network.arcs, visited_ids, ["friend_id"], "left_anti"
    )
    distances, state = frontier, IterationState()
    for routes in iter_shortcut_routes(network, remaining_arcs):
        candidates = network.hubs.join(
            routes, distances.select("user_id", "hops"), ["user_id"]
        )
        candidates = candidates.selectExpr(
            "friend_id AS user_id", "hops + length AS hops", "via_id"
        )
        distances, metrics = state.advance(
            candidates.unionByName(
                distances.withColumn("before", F.col("hops")), allowMissingColumns=True
            )
            .groupBy("user_id")
            .agg(
                F.expr("min(struct(hops, via_id)) AS best"),
                F.min("before").alias("before"),
            )
            .select("user_id", "best.*", "before"),
            n_closer=F.expr("count_if(NOT hops <=> before)"),
        )
        if not metrics["n_closer"]:
            return distances.where(f"hops > {MAX_BFS_LEVELS}").drop("before")


def _expand_frontier(network: Network, levels: list[DataFrame]) -> DataFrame:
    """Return the next BFS level: the frontier's neighbors that are not in the last two levels."""
    candidates = network.arcs_of(levels[-1].select("user_id", "hops")).selectExpr(
        "user_id AS via_id",
        "friend_id AS user_id",
        "hops + 1 AS hops",
        "true AS is_new",
    )
    return (
        candidates.unionByName(
            union_all(levels[-2:]).selectExpr("*", "false AS is_new")
        )
        .groupBy("user_id")
        .agg(*(F.min(name).alias(name) for name in ("hops", "via_id", "is_new")))
        .where("is_new")
        .drop("is_new")
    )


def estimate_hop_reach(network: Network, max_hops: int = 4) -> DataFrame:
    """Estimate how many other users each user can reach within 2 to `max_hops` hops.

    Returns `user_id`, `hops` and `est_reach`. Each user has a HyperLogLog sketch of reachable
    users, and each hop merges in their friends' sketches. Sketch size is fixed regardless of
    cardinality. Estimates can vary with merge order, within the sketch's error.
    """
    exchange = choose_sketch_exchange(network, REACH_SKETCH_BITS)
    state = exchange.first_sketches().selectExpr("*", "array(0L) AS reach")
    for _ in range(2, max_hops + 1):
        merged = exchange.merge_friends(state)
        estimate_expr = "greatest(hll_sketch_estimate(sketch) - 1, array_max(reach))"
        state = merged.withColumn(
            "reach", F.expr(f"array_append(reach, {estimate_expr})")
        )
    return (
        state.selectExpr("user_id", "posexplode_outer(reach) AS (position, est_reach)")
        .where("position > 0")
        .selectExpr("user_id", "position + 1L AS hops", "est_reach")
    )
