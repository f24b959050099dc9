"""Maintain per-user friend counts from add and remove events that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kithlex.incremental.friendships import (
    FRIENDSHIPS,
    bootstrap_friendships,
    write_events,
)
from kithlex.operators.friends.links import filter_valid_changes
from kithlex.storage.scratch import materialize
from kithlex.storage.store import Store, Table
from kithlex.streaming.sink import build_batch_writer

FRIEND_COUNTS = Table(
    "friend_counts",
    "user_id BIGINT, n_before BIGINT, n_after BIGINT, has_events BOOLEAN",
    key=("user_id",),
)


def initialize_friend_counts(store: Store, links: DataFrame) -> None:
    """Bootstrap the friendship and friend count tables if they do not exist yet."""
    bootstrap_friendships(store, links)
    if not store.holds(FRIEND_COUNTS):
        endpoints = store.read(FRIENDSHIPS).selectExpr(
            "explode(array(user_a, user_b)) AS user_id"
        )
        counts = endpoints.groupBy("user_id").agg(
            F.expr("count(*) AS n_before"), F.expr("count(*) AS n_after")
        )
        with store.change():
            store.write(FRIEND_COUNTS, counts.withColumn("has_events", F.lit(False)))


def keep_friend_counts(events: DataFrame, store: Store) -> DataStreamWriter:
    """Incrementally update `n_after` in `FRIEND_COUNTS` and flag users who have events.

    State is keyed by user pair, and counts change only when a friendship's status changes.
    This spreads a high-degree user's events across tasks and avoids recounting their friends.
    """

    def process_batch(batch: DataFrame) -> None:
        status_changes = write_events(store, batch).selectExpr(
            "explode(array(user_a, user_b)) AS user_id",
            "if(are_friends, 1, -1) AS move",
        )
        event_users = filter_valid_changes(batch).selectExpr(
            "explode(array(user_id, friend_id)) AS user_id", "0 AS move"
        )
        by_user = status_changes.unionByName(event_users).groupBy("user_id")
        deltas = materialize(by_user.agg(F.sum("move").alias("move")))
        stored_counts = store.read(FRIEND_COUNTS, among=deltas.select("user_id"))
        counts = deltas.join(stored_counts, "user_id", "left").selectExpr(
            "user_id",
            "coalesce(n_before, 0) AS n_before",
            "coalesce(n_after, 0) + move AS n_after",
            "true AS has_events",
        )
        store.write(FRIEND_COUNTS, counts)

    return build_batch_writer(events, store, process_batch)
