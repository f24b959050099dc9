"""Queries that replay a whole table through a streaming job and return its stored result.

The table is split into batches, and the job is stopped and resumed between them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kithlex.incremental.recommendations import (
    RECOMMENDATIONS,
    bootstrap_recommendations,
)
from kithlex.plans._inputs import create_scratch_store
from kithlex.sources.batches import STORED_ORDER, split_into_batches
from kithlex.sources.tables import load
from kithlex.storage.store import Store
from kithlex.streaming import (
    acceptance,
    friend_counts,
    recommendations,
    runs,
    sessions,
    words,
)
from kithlex.streaming.replay import StreamJob, replay


def _replay_table(
    store: Store, data_dir: str, table_name: str, job: StreamJob
) -> Store:
    """Replay a table in `arrived_ts` order if it has that column, otherwise in storage order."""
    df = load(store.spark, data_dir, table_name)
    order_by = "arrived_ts" if "arrived_ts" in df.columns else STORED_ORDER
    replay(split_into_batches(df, order_by), table_name, store, job)
    return store


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running word counts and first-seen timestamps over a stream of lines."""
    store = _replay_table(
        create_scratch_store(spark), data_dir, "book_lines", words.keep_word_counts
    )
    return store.read(words.RUNNING_COUNTS)


def stream_daily_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20 most frequent words per day, updating for late-arriving lines."""
    store = _replay_table(
        create_scratch_store(spark), data_dir, "book_lines", words.keep_daily_top_words
    )
    return store.read(words.DAILY_TOP_WORDS)


def stream_daily_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed run records into daily run counts, failures and run times per engine."""
    store = _replay_table(
        create_scratch_store(spark), data_dir, "run_timings", runs.keep_daily_run_times
    )
    return store.read(runs.DAILY_RUN_TIMES)


def stream_friend_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each user's top 10 recommendations as adjacency text files arrive."""
    job = recommendations.keep_recommendations
    return _replay_table(
        create_scratch_store(spark), data_dir, "adjacency_lines", job
    ).read(RECOMMENDATIONS)


def stream_lookup_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve one response per streamed lookup request from the stored recommendations."""
    serving_store = create_scratch_store(spark)
    bootstrap_recommendations(serving_store, load(spark, data_dir, "friend_links"))
    job = partial(recommendations.answer_lookups, served=serving_store)
    store = _replay_table(create_scratch_store(spark), data_dir, "lookup_requests", job)
    return store.read(recommendations.ANSWERS)


def stream_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return friend counts before and after all events for each user referenced by an event."""
    store = create_scratch_store(spark)
    friend_counts.initialize_friend_counts(store, load(spark, data_dir, "friend_links"))
    _replay_table(store, data_dir, "friend_events", friend_counts.keep_friend_counts)
    return (
        store.read(friend_counts.FRIEND_COUNTS).where("has_events").drop("has_events")
    )


def stream_request_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every friend request, with its acceptance timestamp if accepted within 24 hours."""
    store = _replay_table(
        create_scratch_store(spark),
        data_dir,
        "friend_events",
        acceptance.keep_request_outcomes,
    )
    return store.read(acceptance.REQUESTS).drop("event_ts")


def stream_friending_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's friend events to detect bursts of requests and dismissals."""
    store = _replay_table(
        create_scratch_store(spark), data_dir, "friend_events", sessions.keep_sessions
    )
    return store.read(sessions.SESSIONS)
