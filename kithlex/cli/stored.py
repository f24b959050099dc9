"""CLI commands that update stored tables incrementally, from batches or streams."""

from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kithlex.cli.commands import CommandRegistry
from kithlex.incremental import corpus, friendships, word_counts
from kithlex.incremental.recommendations import bootstrap_recommendations, refresh
from kithlex.sources.downloads import read_downloads
from kithlex.sources.tables import read_table
from kithlex.storage.store import Store
from kithlex.streaming import (
    acceptance,
    friend_counts,
    recommendations,
    runs,
    sessions,
    words,
)
from kithlex.streaming.inbox import read_inbox_stream
from kithlex.streaming.sink import run_available_now

# Maps each streaming job name to its input table and job function.
_STREAMING_JOBS = {
    "word-counts": ("book_lines", words.keep_word_counts),
    "daily-top-words": ("book_lines", words.keep_daily_top_words),
    "daily-run-times": ("run_timings", runs.keep_daily_run_times),
    "recommendations": ("adjacency_lines", recommendations.keep_recommendations),
    "lookups": ("lookup_requests", recommendations.answer_lookups),
    "friend-counts": ("friend_events", friend_counts.keep_friend_counts),
    "acceptance": ("friend_events", acceptance.keep_request_outcomes),
    "sessions": ("friend_events", sessions.keep_sessions),
}


def add_to(registry: CommandRegistry) -> None:
    """Register the incremental and streaming commands."""
    registry.add("ingest", _ingest, "downloads", "store")
    registry.add("merge-word-counts", _merge_word_counts, "downloads", "store")
    registry.add("merge-friendships", _merge_friendships, "links", "events", "store")
    registry.add("refresh", _refresh_recommendations, "links", "events", "store")
    registry.add_printing("table", _read_stored_table, "store", "name")

    stream_parser = registry.add("stream", _run_stream)
    stream_parser.add_argument("job", choices=_STREAMING_JOBS)
    stream_parser.add_argument("inbox")
    stream_parser.add_argument("store")
    stream_parser.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )
    stream_parser.add_argument(
        "--links", help="for friend-counts: the edge table to start from"
    )
    stream_parser.add_argument(
        "--served", help="for lookups: the store with the recommendations"
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load raw files or a table of downloads into the stored corpus."""
    corpus.ingest(Store(spark, args.store), read_downloads(spark, args.downloads))


def _merge_word_counts(spark: SparkSession, args: Namespace) -> None:
    """Update the stored word counts from raw files or a table of downloads."""
    word_counts.merge_downloads(
        Store(spark, args.store), read_downloads(spark, args.downloads)
    )


def _merge_friendships(spark: SparkSession, args: Namespace) -> None:
    """Merge events into the stored friendships, bootstrapping from the edge table if needed."""
    store = Store(spark, args.store)
    friendships.bootstrap_friendships(
        store, read_table(spark, args.links, "friend_links")
    )
    friendships.merge_events(store, read_table(spark, args.events, "friend_events"))


def _refresh_recommendations(spark: SparkSession, args: Namespace) -> None:
    """Apply events to the stored recommendations, bootstrapping from the edge table if needed."""
    store = Store(spark, args.store)
    bootstrap_recommendations(store, read_table(spark, args.links, "friend_links"))
    refresh(store, read_table(spark, args.events, "friend_events"))


def _read_stored_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the current rows of a stored table."""
    store = Store(spark, args.store)
    return store.read(store.table(args.name))


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on new files in a directory."""
    store = Store(spark, args.store)
    table, job = _STREAMING_JOBS[args.job]
    if args.job == "friend-counts" and args.links:
        friend_counts.initialize_friend_counts(
            store, read_table(spark, args.links, "friend_links")
        )
    if args.job == "lookups":
        if not args.served:
            raise ValueError("lookups need --served")
        job = partial(job, served=Store(spark, args.served))
    writer = job(read_inbox_stream(spark, args.inbox, table), store)
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)
