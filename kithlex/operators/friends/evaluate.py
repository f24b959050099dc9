"""Evaluation metrics for friend recommendations."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlex.functions.ids import PAIR_COLUMNS, ordered_pair
from kithlex.operators.friends import DEFAULT_TOP_K
from kithlex.operators.friends.links import get_dated_friendships, split_at_cutoff
from kithlex.operators.friends.network import Network
from kithlex.operators.friends.recommend import rank_by_mutual_friends
from kithlex.storage.scratch import materialize_with_metrics


def compute_exposure(network: Network, recommendations: DataFrame) -> DataFrame:
    """Count how often each user with at least one friend is recommended to others.

    `n_shown` counts the lists that contain the user and `n_first` those where they rank first.
    `n_reciprocal` counts the candidates on their own list whose lists also contain them.
    """
    pairs = recommendations.groupBy(*ordered_pair("user_id", "candidate_id")).agg(
        F.expr("max(if(candidate_id < user_id, rec_rank, NULL)) AS rank_a"),
        F.expr("max(if(candidate_id > user_id, rec_rank, NULL)) AS rank_b"),
    )
    directed_pairs = pairs.selectExpr(
        "stack(2, user_a, rank_a, rank_b, user_b, rank_b, rank_a) AS (user_id, own, other)"
    )
    counts = directed_pairs.groupBy("user_id").agg(
        F.expr("count(own) AS n_shown"),
        F.expr("count_if(own = 1) AS n_first"),
        F.expr("count(own, other) AS n_reciprocal"),
    )
    return network.degrees.join(counts, "user_id", "left").fillna(0)


def backtest(
    links: DataFrame, cutoff: datetime, max_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute precision@k and recall@k for recommendations built from links before the cutoff.

    A hit is a recommendation that became a friendship. Each new friendship can count as a hit in
    both directions.
    """
    existing_edges, new_edges = split_at_cutoff(get_dated_friendships(links), cutoff)
    new_edges, metrics = materialize_with_metrics(
        new_edges.selectExpr(*PAIR_COLUMNS, "true AS hit"), n_new=F.count("*")
    )
    counts_by_rank = (
        rank_by_mutual_friends(Network(existing_edges), max_k)
        .select("rec_rank", *ordered_pair("user_id", "candidate_id"))
        .join(new_edges, PAIR_COLUMNS, "left")
        .groupBy("rec_rank")
        .agg(F.count("*").alias("n_offers"), F.count("hit").alias("n_hits"))
    )
    zero_counts = links.sparkSession.sql(
        "SELECT 1L AS rec_rank, 0L AS n_offers, 0L AS n_hits"
    )
    return (
        counts_by_rank.unionByName(zero_counts)
        .selectExpr("*", f"explode(sequence(rec_rank, {max_k})) AS k")
        .groupBy("k")
        .agg(F.sum("n_offers").alias("n_offers"), F.sum("n_hits").alias("n_hits"))
        .selectExpr(
            "*",
            "try_divide(n_hits, n_offers) AS precision_at_k",
            f"try_divide(n_hits, {2 * metrics['n_new']}L) AS recall_at_k",
        )
    )
