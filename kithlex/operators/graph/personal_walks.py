"""Friend recommendations using personalized PageRank.

A converged walk has one row per `user_id` visited from its source user (`walker`), with the
accumulated `score` and the residual probability that has not been pushed yet (`held`).
"""

import itertools
import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlex.operators.friends import DEFAULT_TOP_K
from kithlex.operators.friends.network import Network
from kithlex.operators.friends.results import Users, resolve_user_ids
from kithlex.operators.graph.pushes import advance_walks
from kithlex.operators.graph.walks import DAMPING, RESTART_PROBABILITY
from kithlex.operators.ranking import join_top_members, add_running_totals, top_k
from kithlex.operators.skew import skew_join, spread
from kithlex.settings import SHORT_LIST_SIZE
from kithlex.storage.scratch import (
    IterationOutput,
    IterationState,
    materialize,
    materialize_with_metrics,
)

# At least the restart fraction of a user's residual ends up in that user's own score.
_SCORE_ESTIMATE_EXPR = f"score + {RESTART_PROBABILITY}D * held"

# The score each friend would gain if the user pushed their residual.
_RESIDUAL_SHARE_EXPR = f"{RESTART_PROBABILITY * DAMPING}D * held / n_friends"


def rank_by_random_walk(
    network: Network, users: Users, k: int = DEFAULT_TOP_K, tolerance: float = 1e-4
) -> DataFrame:
    """Recommend the top `k` non-friends to each of `users` by personalized PageRank.

    Returns `user_id`, `rec_rank`, `candidate_id` and `score`. Forward push runs until no user's
    residual exceeds `tolerance` per friend, which also bounds each score's error. A walk visits
    O(1 / `tolerance`) users, regardless of network size.

    Near a hub, a walk can converge before reaching `k` non-friends. Every walk therefore gets up
    to two extra rounds that push any residual large enough to move a friend into the top `k`.
    """
    source_users = network.degrees.join(
        resolve_user_ids(network.spark, users), "user_id"
    )
    # The top `depth` users include at least `k` who are neither the source user nor their friends.
    seeds = source_users.selectExpr(
        "user_id AS walker", f"{k + 1} + n_friends AS depth", "*"
    )
    # Unlike a scratch table, a populated cache preserves partitioning for each iteration's join.
    adjacency = _get_friends_with_degrees(network).persist()
    try:
        adjacency.count()
        walks = _run_forward_push(adjacency, seeds, tolerance)
    finally:
        adjacency.unpersist()
    for remaining_rounds in (2, 1, 0):
        recommendations = materialize(_top_k_non_friends(network, walks, k))
        if (
            not remaining_rounds
            or (walks := _propagate_residuals(network, walks, recommendations, k))
            is None
        ):
            return recommendations


def _top_k_non_friends(network: Network, walks: DataFrame, k: int) -> DataFrame:
    non_friends = (
        walks.selectExpr("walker", "user_id", _SCORE_ESTIMATE_EXPR)
        .toDF("user_id", "friend_id", "score")
        .where("user_id != friend_id AND score > 0")
        .join(network.arcs, ["user_id", "friend_id"], "left_anti")
    )
    ranked = top_k(
        non_friends, ["user_id"], [F.desc("score"), "friend_id"], k, "rec_rank"
    )
    return ranked.selectExpr(
        "user_id", "rec_rank", "friend_id AS candidate_id", "score"
    )


def _propagate_residuals(
    network: Network, walks: DataFrame, recommendations: DataFrame, k: int
) -> DataFrame | None:
    """Push residuals whose per-friend gain exceeds the k-th score, or return `None` if none does.

    All of a user's friends gain the same amount and ties go to the smaller id, so a hub's
    residual is pushed only to its first `depth` friends.
    """
    thresholds = recommendations.where(F.col("rec_rank") == k).selectExpr(
        "user_id AS walker", "score AS bar"
    )
    walks, metrics = materialize_with_metrics(
        skew_join(walks, thresholds, ["walker"], "left").selectExpr(
            *walks.columns,
            f"if({_RESIDUAL_SHARE_EXPR} > coalesce(bar, 0), held, 0) AS pushed",
        ),
        n=F.count_if(F.col("pushed") > 0),
    )
    if not metrics["n"]:
        return None
    senders = walks.where("pushed > 0")
    friends = network.arcs_of(senders.select("user_id").distinct()).toDF(
        "user_id", "member"
    )
    ranked_friends = add_running_totals(friends, ["user_id"], ["member"], place="1")
    incoming = join_top_members(senders, ranked_friends, ["user_id"]).selectExpr(
        "walker",
        "depth",
        "explode(head) AS user_id",
        f"{DAMPING}D * pushed / n_friends AS held",
    )
    incoming = network.hubs.join(incoming, network.degrees, ["user_id"])
    return materialize(
        _sum_walk_states(
            _deduct_pushed_residuals(walks).unionByName(incoming, True)
        ).drop("pushed")
    )


def _run_forward_push(
    adjacency: DataFrame, seeds: DataFrame, tolerance: float
) -> DataFrame:
    """Run all walks to convergence, removing each from the loop as soon as it converges."""
    seed_expr = (
        "struct(1D AS share, array(user_id) AS ids, array(n_friends) AS degrees)"
    )
    walks = seeds.selectExpr(
        "walker",
        "depth",
        "0L AS n_visits",
        "binary(NULL) AS visits",
        f"array({seed_expr}) AS arrivals",
    )
    state = IterationState()
    converged = IterationOutput(
        seeds.selectExpr("*", "0D AS score", "0D AS held").limit(0)
    )
    for momentum in _iter_push_momenta():
        walks, metrics = state.advance(
            advance_walks(walks, momentum, tolerance),
            n_live=F.count("visits"),
            n_settled=F.count("contenders"),
        )
        if metrics["n_settled"]:
            converged.add(walks.select("walker", "depth", F.inline("contenders")))
        if not metrics["n_live"]:
            return converged.all_parts()
        walks = _attach_incoming_pushes(walks.where("n_visits > 0"), adjacency)


def _iter_push_momenta() -> Iterator[float]:
    """Yield each iteration's momentum, which affects convergence speed but not the error bound.

    Low momentum suits walks that spread through the network and converge in a few iterations.
    The remaining walks are confined to small components, for which the optimal value is known.
    Momentum finally drops to zero, which guarantees convergence.
    """
    yield from itertools.repeat(0.15, 7)
    yield from itertools.repeat(2 / (1 + math.sqrt(1 - DAMPING**2)) - 1, 30)
    yield from itertools.repeat(0.0)


def _get_friends_with_degrees(network: Network) -> DataFrame:
    """Return each `user_id` with its friends' `ids` and `degrees`, in chunks of bounded size."""
    arcs = network.edges_with_degrees.selectExpr(
        "stack(2, user_a, degree_a, user_b, degree_b, user_b, degree_b, user_a, degree_a)"
        " AS (user_id, degree, friend_id, n_friends)"
    )
    chunk = F.expr(
        f"pmod(hash(friend_id), ceil(degree / {SHORT_LIST_SIZE.get(network.spark)}))"
    )
    chunks = arcs.groupBy("user_id", chunk.alias("chunk"))
    friends = F.sort_array(F.collect_list(F.struct("friend_id", "n_friends"))).alias(
        "friends"
    )
    adjacency = chunks.agg(friends).select(
        "user_id", "friends.friend_id", "friends.n_friends"
    )
    return spread(adjacency.toDF("user_id", "ids", "degrees"), "user_id")


def _attach_incoming_pushes(walks: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Attach each push's recipients to its walk. Adjacency lists are shuffled as whole arrays."""
    incoming = (
        walks.select("walker", F.inline("pushes"))
        .join(adjacency.hint("shuffle_hash"), "user_id")
        .select("walker", F.struct("share", "ids", "degrees").alias("arrival"))
    )
    state_columns = ("depth", "n_visits", "visits")
    combined = (
        walks.select("walker", *state_columns)
        .unionByName(incoming, True)
        .repartition("walker")
    )
    state_aggs = (F.any_value(name, True).alias(name) for name in state_columns)
    return combined.groupBy("walker").agg(
        *state_aggs, F.collect_list("arrival").alias("arrivals")
    )


def _deduct_pushed_residuals(walks: DataFrame) -> DataFrame:
    return walks.selectExpr(
        "walker",
        "depth",
        "user_id",
        "n_friends",
        f"score + {RESTART_PROBABILITY}D * pushed AS score",
        "held - pushed AS held",
        "pushed",
    )


def _sum_walk_states(partial_states: DataFrame) -> DataFrame:
    totals = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("score", "held", "pushed")
    )
    return partial_states.groupBy("walker", "depth", "user_id", "n_friends").agg(
        *totals
    )
