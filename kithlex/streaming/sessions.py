"""Incrementally sessionize a stream of friend events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kithlex.functions.times import to_micros, time_bucket
from kithlex.sources.tables import SCHEMAS
from kithlex.storage.merge import write_diff
from kithlex.storage.scratch import materialize
from kithlex.storage.store import Store, Table
from kithlex.streaming.sink import build_batch_writer

# An inactivity gap longer than this starts a new session.
SESSION_GAP = timedelta(minutes=30)

# An event is late if its arrival delay exceeds this threshold.
ALLOWED_LATENESS = timedelta(hours=1)

SESSIONS = Table(
    "sessions",
    "user_id BIGINT, start_ts TIMESTAMP, last_ts TIMESTAMP,"
    " n_events BIGINT, n_requests BIGINT, n_dismissals BIGINT",
    key=("user_id", "start_ts"),
    n_lookup_columns=1,
)
LATE_EVENTS = Table("late_events", SCHEMAS["friend_events"])


def keep_sessions(events: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain each user's `SESSIONS`, including open ones, and route late events to `LATE_EVENTS`.

    Lateness depends only on a row's event time and arrival time, so clock skew in other events
    and batch boundaries cannot affect the result. A new event can extend a stored session at either
    end or merge two sessions. No watermark is set: events and duplicates may arrive in any order.
    """
    delay = F.unix_micros("arrived_ts") - F.unix_micros("event_ts")
    is_late = delay > to_micros(ALLOWED_LATENESS)

    def process_batch(batch: DataFrame) -> None:
        store.write(LATE_EVENTS, batch.where(is_late))
        intervals = materialize(_preaggregate_events(batch.where(~is_late)))
        existing = materialize(_find_nearby_sessions(store, intervals))
        write_diff(
            store, SESSIONS, existing, _merge_sessions(intervals.unionByName(existing))
        )

    valid_events = events.dropna(subset=["user_id", "event_ts"]).dropDuplicates(
        ["event_id"]
    )
    return build_batch_writer(valid_events, store, process_batch)


def _find_nearby_sessions(store: Store, intervals: DataFrame) -> DataFrame:
    """Return stored sessions within `SESSION_GAP` of the time range of their user's new events."""
    time_bounds = intervals.groupBy("user_id").agg(
        (F.unix_micros(F.min("start_ts")) - to_micros(SESSION_GAP)).alias("earliest"),
        (F.unix_micros(F.max("last_ts")) + to_micros(SESSION_GAP)).alias("latest"),
    )
    return (
        store.read(SESSIONS, among=intervals.select("user_id"))
        .join(time_bounds, "user_id")
        .where("unix_micros(last_ts) >= earliest AND unix_micros(start_ts) <= latest")
        .drop("earliest", "latest")
    )


def _preaggregate_events(events: DataFrame) -> DataFrame:
    """Pre-aggregate each user's events into time buckets of width `SESSION_GAP`.

    Events in one bucket always belong to the same session. This limits the window function's
    input to one row per user and bucket, even for very active users.
    """
    intervals = events.selectExpr(
        "user_id",
        "event_ts AS start_ts",
        "event_ts AS last_ts",
        "1L AS n_events",
        "bigint(event_kind <=> 'request') AS n_requests",
        "bigint(event_kind <=> 'dismiss') AS n_dismissals",
    )
    return _merged(intervals, time_bucket("start_ts", SESSION_GAP))


def _merge_sessions(intervals: DataFrame) -> DataFrame:
    """Merge each user's intervals that overlap or are at most `SESSION_GAP` apart."""
    user_window = Window.partitionBy("user_id").orderBy("start_ts", "last_ts")
    prev_end_ts = F.max("last_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.unix_micros("start_ts") - F.unix_micros(prev_end_ts)
    flagged = intervals.withColumn("opens", gap > to_micros(SESSION_GAP))
    return _merged(flagged, F.count_if("opens").over(user_window))


def _merged(intervals: DataFrame, group_key: Column) -> DataFrame:
    return (
        intervals.withColumn("group", group_key)
        .groupBy("user_id", "group")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("last_ts").alias("last_ts"),
            *(
                F.sum(name).alias(name)
                for name in ("n_events", "n_requests", "n_dismissals")
            ),
        )
        .drop("group")
    )
