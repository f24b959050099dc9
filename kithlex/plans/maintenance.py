"""Queries that build stored results incrementally, resuming from committed state."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kithlex.incremental import corpus, friendships, recommendations, word_counts
from kithlex.jobs import full_run
from kithlex.plans._inputs import (
    export_adjacency_text_files,
    export_book_text_files,
    create_scratch_store,
)
from kithlex.sources.batches import split_into_batches
from kithlex.sources.tables import load, table_path
from kithlex.storage.scratch import new_scratch_path
from kithlex.storage.store import Store


def _apply_in_batches(
    store: Store,
    df: DataFrame,
    order: str,
    apply_batch: Callable[[Store, DataFrame], None],
) -> Store:
    """Apply `df` in batches, reopening the store so each batch sees only committed state."""
    for batch in split_into_batches(df, order):
        apply_batch(store.reopened(), batch)
    return store.reopened()


def full_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five-job pipeline, stopping after the second job and then resuming."""
    inputs = full_run.InputPaths(
        texts=export_book_text_files(spark, data_dir),
        downloads=table_path(data_dir, "book_files"),
        run_log=table_path(data_dir, "run_timings"),
        adjacency=export_adjacency_text_files(spark, data_dir),
    )
    output_root = new_scratch_path(spark, "full-run")
    full_run.run_all(spark, inputs, output_root, stop_after="word_count_report")
    full_run.run_all(spark, inputs, output_root)
    return full_run.summary(spark, output_root)


def corpus_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw downloads into a table of numbered lines, keeping each file's latest version."""
    downloads = load(spark, data_dir, "book_files")
    store = _apply_in_batches(
        create_scratch_store(spark), downloads, "download_id", corpus.ingest
    )
    return store.read(corpus.LINES)


def word_count_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all downloads into the stored word counts, retracting counts of superseded files."""
    downloads = load(spark, data_dir, "book_files")
    merge_batch = word_counts.merge_downloads
    store = _apply_in_batches(
        create_scratch_store(spark), downloads, "download_id", merge_batch
    )
    return store.read(word_counts.WORD_COUNTS)


def friendship_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all add and remove events into the stored friendships, batched in arrival order."""
    store = create_scratch_store(spark)
    friendships.bootstrap_friendships(store, load(spark, data_dir, "friend_links"))
    events = load(spark, data_dir, "friend_events")
    store = _apply_in_batches(store, events, "arrived_ts", friendships.merge_events)
    return store.read(friendships.FRIENDSHIPS)


def recommendations_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored recommendations from friend events and return the lists that changed."""
    store = create_scratch_store(spark)
    recommendations.bootstrap_recommendations(
        store, load(spark, data_dir, "friend_links")
    )
    previous = store.read(recommendations.RECOMMENDATIONS)
    recommendations.refresh(store, load(spark, data_dir, "friend_events"))
    return recommendations.diff_recommendations(
        previous, store.read(recommendations.RECOMMENDATIONS)
    )
