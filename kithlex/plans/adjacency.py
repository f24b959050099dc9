"""Queries on the adjacency list file, the recommender's input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlex.functions.ids import format_ids
from kithlex.jobs.friends import export_adjacency, quarantine_lines, recommend_friends
from kithlex.operators.friends import adjacency
from kithlex.operators.friends.links import diff_friendships
from kithlex.operators.friends.results import format_recommendations
from kithlex.plans._inputs import export_adjacency_text_files
from kithlex.sources.adjacency import read_id_lists, parse_valid_lists
from kithlex.sources.tables import load, load_repartitioned
from kithlex.sources.text import read_numbered_lines
from kithlex.storage.scratch import new_scratch_path


def _lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_valid_lists(load_repartitioned(spark, data_dir, "adjacency_lines"))


def _write_recommendation_files(spark: SparkSession, data_dir: str) -> str:
    output_path = new_scratch_path(spark, "recommendations")
    recommend_friends(spark, export_adjacency_text_files(spark, data_dir), output_path)
    return output_path


def friend_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the text file job and return each user's top 10 non-friends by mutual friend count."""
    output_path = _write_recommendation_files(spark, data_dir)
    return read_id_lists(spark, output_path, "recommendations").drop("line")


def recommendations_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of the recommender's output files, numbered in output order."""
    return read_numbered_lines(spark, _write_recommendation_files(spark, data_dir))


def recommendations_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend friends for the requested users, using only the lists that reference them."""
    requests = load(spark, data_dir, "lookup_requests")
    return format_recommendations(
        adjacency.recommend(_lists(spark, data_dir), users=requests)
    )


def adjacency_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid line into a user ID and plain decimal friend IDs in their original order."""
    return _lists(spark, data_dir).select(
        "line_no",
        "user_id",
        F.size("friends").cast("long").alias("n_friends"),
        format_ids("friends").alias("friends"),
    )


def adjacency_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that fail strict validation and return them with the rejection reason."""
    lines = load(spark, data_dir, "adjacency_lines")
    return quarantine_lines(lines, new_scratch_path(spark, "quarantine"))


def adjacency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit valid lines per user for missing, duplicate or asymmetric entries that bias counts."""
    return adjacency.audit_adjacency(_lists(spark, data_dir))


def adjacency_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the edge table as normalized, symmetric adjacency text and read it back."""
    output_path = new_scratch_path(spark, "export")
    export_adjacency(load(spark, data_dir, "friend_links"), output_path)
    return read_id_lists(spark, output_path, "friends").drop("friends")


def direct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the adjacency lists to undirected edges with an occurrence count per edge."""
    return adjacency.get_direct_edges(_lists(spark, data_dir))


def friend_wedges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every wedge (friend-of-friend path) with its intermediate user."""
    return adjacency.generate_wedges(_lists(spark, data_dir))


def pair_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mutual friend count and direct edge flag for each pair within two hops."""
    return adjacency.aggregate_pair_evidence(_lists(spark, data_dir))


def mutual_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mutual friends for pairs of users who are not already friends."""
    return adjacency.mutual_friend_counts(_lists(spark, data_dir))


def friend_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all unranked candidates for each requested user, for custom ranking downstream."""
    return adjacency.candidates(
        _lists(spark, data_dir), load(spark, data_dir, "lookup_requests")
    )


def friendship_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return friendships added to or dropped from the edge table since the adjacency snapshot."""
    snapshot_edges = adjacency.explode_friend_lists(_lists(spark, data_dir))
    return diff_friendships(snapshot_edges, load(spark, data_dir, "friend_links"))
