"""Load tables from a data directory and prepare them as job inputs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from kithlex.operators.friends.network import Network
from kithlex.sources.tables import load, load_repartitioned
from kithlex.sources.text import write_lines
from kithlex.storage.scratch import new_scratch_path
from kithlex.storage.store import Store

# Friendships at or after this cutoff are held out to evaluate recommendations made before it.
FRIENDSHIP_CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)

# Runs at or after this cutoff are held out to evaluate the run-time model.
RUN_CUTOFF = datetime(2024, 7, 22, tzinfo=UTC)


def load_network(spark: SparkSession, data_dir: str) -> Network:
    """Load the friendship network from `friend_links`."""
    return Network.from_links(load(spark, data_dir, "friend_links"))


def book_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus, repartitioned so that tokenization uses all cores."""
    return load_repartitioned(spark, data_dir, "book_lines")


def export_book_text_files(spark: SparkSession, data_dir: str) -> str:
    """Export all non-null corpus lines as text files and return the output directory."""
    path = new_scratch_path(spark, "texts")
    write_lines(book_lines(spark, data_dir).where("line IS NOT NULL"), path)
    return path


def export_adjacency_text_files(spark: SparkSession, data_dir: str) -> str:
    """Export all adjacency lines as text files and return the output directory."""
    path = new_scratch_path(spark, "adjacency")
    write_lines(load_repartitioned(spark, data_dir, "adjacency_lines"), path)
    return path


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty store in the scratch directory."""
    return Store(spark, new_scratch_path(spark, "store"))
