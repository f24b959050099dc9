"""Recommendation queries on the edge table, and their evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession

from kithlex.operators.friends import evaluate, recommend
from kithlex.operators.friends.links import get_all_user_ids, normalize_pairs
from kithlex.operators.friends.network import Network
from kithlex.operators.friends.results import resolve_user_ids
from kithlex.operators.graph.personal_walks import rank_by_random_walk
from kithlex.plans._inputs import FRIENDSHIP_CUTOFF, load_network
from kithlex.sources.tables import load


def friend_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 candidates by mutual friend count, including hubs."""
    return recommend.rank_by_mutual_friends(load_network(spark, data_dir))


def recommendations_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested users' recommendations with the mutual friends supporting each."""
    users = resolve_user_ids(spark, load(spark, data_dir, "lookup_requests"))
    edges = normalize_pairs(load(spark, data_dir, "friend_links"))
    return recommend.explain_recommendations(Network.around(edges, users), users)


def recommendations_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10 recommendations per known user, padding with the most popular users."""
    requested_users = load(spark, data_dir, "lookup_requests").select("user_id")
    users = get_all_user_ids(load(spark, data_dir, "friend_links")).unionByName(
        requested_users
    )
    return recommend.rank_with_popularity_fallback(load_network(spark, data_dir), users)


def recommendations_adamic_adar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidates by Adamic-Adar score, which down-weights high-degree mutual friends."""
    return recommend.rank_by_adamic_adar(load_network(spark, data_dir))


def recommendations_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidates by Jaccard similarity of friend sets, which avoids popularity bias."""
    return recommend.rank_by_jaccard(load_network(spark, data_dir))


def recommendations_not_dismissed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidates, excluding those the user already dismissed or sent a friend request."""
    events = load(spark, data_dir, "friend_events")
    exclusions = events.where("event_kind IN ('dismiss', 'request')")
    return recommend.rank_by_mutual_friends(
        load_network(spark, data_dir), unwanted=exclusions
    )


def recommendations_random_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidates for the requested users by personalized PageRank."""
    return rank_by_random_walk(
        load_network(spark, data_dir), load(spark, data_dir, "lookup_requests")
    )


def approx_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate recommendations at lower cost by skipping only the paths through hubs."""
    return recommend.rank_excluding_hubs(load_network(spark, data_dir))


def second_degree_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of recommendation candidates for each user."""
    return recommend.count_candidates(load_network(spark, data_dir))


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each user is recommended, to identify overexposed and unexposed users."""
    network = load_network(spark, data_dir)
    return evaluate.compute_exposure(network, recommend.rank_by_mutual_friends(network))


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest recommendations as of the cutoff date against friendships formed since then."""
    return evaluate.backtest(load(spark, data_dir, "friend_links"), FRIENDSHIP_CUTOFF)
