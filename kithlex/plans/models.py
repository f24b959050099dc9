"""Queries that train a model and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from kithlex.models import embeddings, genres, new_links, run_times, topics
from kithlex.plans._inputs import (
    FRIENDSHIP_CUTOFF,
    RUN_CUTOFF,
    book_lines,
    load_network,
)
from kithlex.sources.tables import load, write_table
from kithlex.storage.scratch import new_scratch_path


def link_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted link probabilities and actual outcomes for nearby non-friend pairs."""
    links = load(spark, data_dir, "friend_links")
    return new_links.predict_links(
        links, FRIENDSHIP_CUTOFF, new_scratch_path(spark, "model")
    )


def user_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return low-dimensional user embeddings in which friends have similar vectors."""
    vectors = embeddings.embed(load_network(spark, data_dir))
    return write_table(vectors, new_scratch_path(spark, "embeddings"))


def recommendations_latent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 non-friends per user by latent factors, without requiring a mutual friend."""
    return embeddings.recommend_by_latent_factors(load_network(spark, data_dir))


def run_time_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict post-cutoff run times from engine and input size, alongside the actual times."""
    timings = load(spark, data_dir, "run_timings")
    lines = load(spark, data_dir, "book_lines")
    return run_times.predict_later_runs(
        timings, lines, RUN_CUTOFF, new_scratch_path(spark, "model")
    )


def genre_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each file's genre with its own label held out of training."""
    return genres.predict_genres(
        book_lines(spark, data_dir), load(spark, data_dir, "book_genres")
    )


def dataset_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's topic distribution, with the top words for each topic."""
    return topics.infer_dataset_topics(book_lines(spark, data_dir))
