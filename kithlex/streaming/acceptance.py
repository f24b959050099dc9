"""Match friend requests to their acceptances, regardless of arrival order."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kithlex.functions.times import to_micros, time_bucket
from kithlex.operators.friends.links import filter_valid_events
from kithlex.storage.scratch import materialize
from kithlex.storage.store import Store, Table
from kithlex.streaming.sink import build_batch_writer

# An add event counts as an acceptance if it follows the request within this interval.
ACCEPTANCE_WINDOW = timedelta(hours=24)

# Each pair's events are sorted within time buckets of this width to limit skew from hot pairs.
_TIME_BUCKET = timedelta(minutes=10)

_USER_PAIR_KEY = ["user_id", "friend_id"]

REQUESTS = Table(
    "requests",
    "event_id BIGINT, user_id BIGINT, friend_id BIGINT, event_ts TIMESTAMP, accepted_ts TIMESTAMP",
    key=(*_USER_PAIR_KEY, "event_id"),
    n_lookup_columns=2,
)
# Add events, with their IDs swapped so that `user_id` is the requester.
ACCEPTANCES = Table(
    "acceptances",
    "user_id BIGINT, friend_id BIGINT, event_ts TIMESTAMP",
    key=(*_USER_PAIR_KEY, "event_ts"),
    n_lookup_columns=2,
)


def keep_request_outcomes(events: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert each request into `REQUESTS` with its earliest acceptance time, or null if none.

    A stream-stream join would drop late events and withhold pending requests. Instead, both sides
    are persisted, and each micro-batch recomputes the user pairs it contains.
    """

    def process_batch(batch: DataFrame) -> None:
        new_requests = batch.where("event_kind = 'request'").select(
            "event_id", *ACCEPTANCES.key
        )
        new_adds = batch.where("event_kind = 'add'").select(
            "friend_id", "user_id", "event_ts"
        )
        new_adds = store.write(ACCEPTANCES, new_adds.toDF(*ACCEPTANCES.key).distinct())
        pairs = (
            new_requests.select(_USER_PAIR_KEY)
            .union(new_adds.select(_USER_PAIR_KEY))
            .distinct()
        )
        requests = (
            store.read(REQUESTS, among=pairs)
            .drop("accepted_ts")
            .unionByName(new_requests)
        )
        acceptances = store.read(ACCEPTANCES, among=pairs).unionByName(new_adds)
        store.write(REQUESTS, _with_first_acceptance(requests.distinct(), acceptances))

    return build_batch_writer(
        filter_valid_events(events).where("event_kind IN ('request', 'add')"),
        store,
        process_batch,
    )


def _with_first_acceptance(requests: DataFrame, acceptances: DataFrame) -> DataFrame:
    """Add `accepted_ts` using a sort-based forward as-of join, avoiding a many-to-many join."""
    timeline = materialize(
        requests.unionByName(
            acceptances.selectExpr("*", "event_ts AS add_ts"), allowMissingColumns=True
        ).withColumn("slot", time_bucket("event_ts", _TIME_BUCKET))
    )
    bucket_key = [*_USER_PAIR_KEY, "slot"]
    later_buckets_window = (
        Window.partitionBy(*_USER_PAIR_KEY)
        .orderBy(F.desc("slot"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_add_after_bucket = (
        timeline.groupBy(bucket_key)
        .agg(F.min("add_ts").alias("add_ts"))
        .select(
            *bucket_key, F.min("add_ts").over(later_buckets_window).alias("after_slot")
        )
    )
    bucket_window = Window.partitionBy(*bucket_key).orderBy(F.desc("event_ts"))
    delay = F.unix_micros("next_add") - F.unix_micros("event_ts")
    return (
        timeline.join(next_add_after_bucket, bucket_key)
        .withColumn(
            "next_add", F.coalesce(F.min("add_ts").over(bucket_window), "after_slot")
        )
        .where("add_ts IS NULL")
        .withColumn(
            "accepted_ts",
            F.when(delay <= to_micros(ACCEPTANCE_WINDOW), F.col("next_add")),
        )
    )
