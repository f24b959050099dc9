"""Incremental updates to the friendship table from a change feed of add and remove events."""

from pyspark.sql import DataFrame

from kithlex.functions.ids import PAIR_COLUMNS
from kithlex.operators.friends.links import (
    get_dated_friendships,
    get_latest_changes,
    get_rejected_changes,
)
from kithlex.sources.tables import SCHEMAS
from kithlex.storage.merge import get_newer_rows
from kithlex.storage.store import Store, Table

FRIENDSHIPS = Table(
    "friendships",
    "user_a BIGINT, user_b BIGINT, changed_ts TIMESTAMP",
    key=tuple(PAIR_COLUMNS),
)
# Retains tombstones so that an older, late-arriving add cannot restore a removed friendship.
LATEST_EVENTS = Table(
    "deciding_events",
    "user_a BIGINT, user_b BIGINT, event_ts TIMESTAMP, event_id BIGINT, are_friends BOOLEAN",
    key=tuple(PAIR_COLUMNS),
)
QUARANTINED_EVENTS = Table(
    "unusable_events", f"{SCHEMAS['friend_events']}, reason STRING", key=("event_id",)
)


def bootstrap_friendships(store: Store, links: DataFrame) -> None:
    """Initialize `FRIENDSHIPS` from an edge table if it does not exist yet."""
    if not store.holds(FRIENDSHIPS):
        with store.change():
            friendships = get_dated_friendships(links).withColumnRenamed(
                "since_ts", "changed_ts"
            )
            store.write(FRIENDSHIPS, friendships)


def merge_events(store: Store, events: DataFrame) -> None:
    """Commit a batch of events, applying the latest per pair, ordered by timestamp and then id."""
    with store.change():
        write_events(store, events)


def write_events(store: Store, events: DataFrame) -> DataFrame:
    """Write a batch of events within an open transaction, quarantining invalid ones.

    Returns the pairs whose friendship status changed, with `are_friends`.
    """
    newer_events = get_newer_rows(
        store, LATEST_EVENTS, get_latest_changes(events), ["event_ts", "event_id"]
    )
    latest_events = store.write(LATEST_EVENTS, newer_events)
    updates = latest_events.withColumnRenamed("event_ts", "changed_ts")
    store.write(FRIENDSHIPS, updates, delete_if="NOT are_friends")
    store.write(QUARANTINED_EVENTS, get_rejected_changes(events))
    existing = store.read(FRIENDSHIPS, among=latest_events.select(PAIR_COLUMNS))
    return (
        latest_events.join(
            existing.selectExpr(*PAIR_COLUMNS, "true AS were_friends"),
            PAIR_COLUMNS,
            "left",
        )
        .where("are_friends != coalesce(were_friends, false)")
        .select(*PAIR_COLUMNS, "are_friends")
    )
