"""PageRank over the friendship graph."""

import itertools
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlex.operators.friends.network import Network
from kithlex.storage.scratch import IterationState

# The probabilities that a random walk follows an edge or restarts.
DAMPING = 0.85
RESTART_PROBABILITY = 0.15

# Number of PageRank iterations run as one Spark job between convergence checks.
ITERATIONS_PER_JOB = 6


def compute_pagerank(network: Network, tolerance: float = 1e-3) -> DataFrame:
    """Return `user_id` and PageRank `score`, with a relative error of at most `tolerance`.

    The graph is undirected, so Chebyshev acceleration applies and needs about a third as many
    iterations as the power method. Symmetry also gives the stopping criterion: a score's error
    per friend is at most the largest residual per friend divided by `RESTART_PROBABILITY`.
    """
    # Scores are scaled to a mean of 1. `score` is one unaccelerated iteration from the last `guess`.
    scores = network.degrees.selectExpr(
        "user_id", "n_friends", "1D AS guess", "1D AS previous"
    )
    weights = _iter_chebyshev_weights()
    state = IterationState()
    while True:
        for weight in itertools.islice(weights, ITERATIONS_PER_JOB):
            scores = _run_pagerank_iteration(network, scores, weight)
        scores, metrics = state.advance(
            scores,
            error=F.expr(
                f"max(abs(score - previous) / n_friends) * {DAMPING / RESTART_PROBABILITY}D"
            ),
            least=F.expr("min(score / n_friends)"),
        )
        if not network.n_users or metrics["error"] <= tolerance * (
            metrics["least"] - metrics["error"]
        ):
            return scores.selectExpr("user_id", f"score / {network.n_users} AS score")


def _iter_chebyshev_weights() -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - DAMPING**2 * weight / 4)
        yield weight


def _run_pagerank_iteration(
    network: Network, scores: DataFrame, weight: float
) -> DataFrame:
    return (
        network.send(scores.select("user_id", "n_friends", "guess", "previous"))
        .groupBy("user_id")
        .agg(
            F.expr("count(*) - 1 AS n_friends"),
            F.expr(
                f"{RESTART_PROBABILITY}D + {DAMPING}D * sum(if(own, 0, guess / n_friends)) AS score"
            ),
            F.expr("sum(if(own, guess, 0)) AS current"),
            F.expr("sum(if(own, previous, 0)) AS older"),
        )
        .selectExpr(
            "user_id",
            "n_friends",
            "score",
            f"older + {weight}D * (score - older) AS guess",
            "current AS previous",
        )
    )
