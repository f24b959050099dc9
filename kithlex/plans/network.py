"""Queries on the structure of the friendship network."""

from pyspark.sql import DataFrame, SparkSession

from kithlex.operators.friends.pairs import find_similar_users
from kithlex.operators.graph import cohesion, reach, triangles, walks
from kithlex.operators.graph.components import find_connected_components
from kithlex.operators.graph.growth import compute_monthly_growth
from kithlex.plans._inputs import load_network
from kithlex.sources.tables import load


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree distribution and the share of pairs generated by high-degree users."""
    return reach.compute_degree_distribution(load_network(spark, data_dir))


def degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's shortest-path distance and next hop to the highest-degree user."""
    return reach.compute_hop_distances(load_network(spark, data_dir))


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the network's connected components, which recommendations cannot cross."""
    return find_connected_components(load_network(spark, data_dir))


def friend_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient."""
    return triangles.compute_clustering_coefficients(load_network(spark, data_dir))


def friend_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's circles: the connected components of the subgraph of their friends."""
    return triangles.find_friend_circles(load_network(spark, data_dir))


def friend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely connected users by label propagation."""
    return cohesion.detect_communities(load_network(spark, data_dir))


def friend_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's core number in the network's k-core decomposition."""
    return cohesion.compute_core_numbers(load_network(spark, data_dir))


def friend_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's PageRank to within 0.1% relative error."""
    return walks.compute_pagerank(load_network(spark, data_dir))


def network_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly network growth, including new friendships with a prior mutual friend."""
    return compute_monthly_growth(load(spark, data_dir, "friend_links"))


def approx_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users reachable from each user within two, three and four hops."""
    return reach.estimate_hop_reach(load_network(spark, data_dir))


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose friend sets have high Jaccard similarity, without comparing all pairs."""
    return find_similar_users(load_network(spark, data_dir))


def approx_closure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triadic closure rate by the degree of the mutual friend."""
    return triangles.estimate_closure_rates(load_network(spark, data_dir))
