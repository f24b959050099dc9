"""Derive friendships from raw `user_id` and `friend_id` rows and from change events."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlex.functions.ids import PAIR_COLUMNS, ordered_pair

# The comparison also filters out rows where either id is null.
_NOT_SELF_LINK = "user_id != friend_id"
_IS_VALID_EVENT = f"{_NOT_SELF_LINK} AND event_ts IS NOT NULL"
_IS_CHANGE_EVENT = "event_kind IN ('add', 'remove')"


def normalize_pairs(links: DataFrame) -> DataFrame:
    """Drop self-links and null ids, and order each pair so that `user_a` < `user_b`."""
    return links.where(_NOT_SELF_LINK).select(*ordered_pair("user_id", "friend_id"))


def friendships(links: DataFrame) -> DataFrame:
    """Return the deduplicated output of `normalize_pairs`."""
    return normalize_pairs(links).distinct()


def get_dated_friendships(links: DataFrame) -> DataFrame:
    """Return friendships with their earliest `since_ts`, flagged `undated` if any row lacks one."""
    return (
        links.where(_NOT_SELF_LINK)
        .groupBy(*ordered_pair("user_id", "friend_id"))
        .agg(
            F.min("since_ts").alias("since_ts"),
            F.expr("bool_or(since_ts IS NULL) AS undated"),
        )
    )


def split_at_cutoff(
    dated_edges: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split the output of `get_dated_friendships` into edges before the cutoff and the rest.

    Undated friendships may predate the cutoff, so they go in the first DataFrame.
    """
    may_predate_cutoff = F.col("undated") | (F.col("since_ts") < F.lit(cutoff))
    return dated_edges.where(may_predate_cutoff), dated_edges.where(~may_predate_cutoff)


def get_all_user_ids(links: DataFrame) -> DataFrame:
    """Return each distinct `user_id` from either side of a link, including invalid links."""
    return (
        links.selectExpr("explode(array(user_id, friend_id)) AS user_id")
        .dropna()
        .distinct()
    )


def diff_friendships(old_links: DataFrame, new_links: DataFrame) -> DataFrame:
    """Return friendships found in only one of two snapshots, with `change_kind` added or dropped."""
    tagged_links = old_links.selectExpr(
        "user_id", "friend_id", "false AS is_later"
    ).unionByName(new_links.selectExpr("user_id", "friend_id", "true AS is_later"))
    return (
        tagged_links.where(_NOT_SELF_LINK)
        .groupBy(*ordered_pair("user_id", "friend_id"))
        .agg(
            F.expr("bool_or(NOT is_later) AS before"),
            F.expr("bool_or(is_later) AS after"),
        )
        .where("before != after")
        .selectExpr(*PAIR_COLUMNS, "if(after, 'added', 'dropped') AS change_kind")
    )


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep events that have a timestamp and two distinct, non-null user ids."""
    return events.where(_IS_VALID_EVENT)


def filter_valid_changes(events: DataFrame) -> DataFrame:
    """Keep valid events that add or remove a friendship."""
    return filter_valid_events(events).where(_IS_CHANGE_EVENT)


def get_rejected_changes(events: DataFrame) -> DataFrame:
    """Return invalid add and remove events, deduplicated and with a rejection `reason`."""
    reason = (
        F.when(F.expr("user_id IS NULL OR friend_id IS NULL"), "missing_id")
        .when(F.expr("user_id = friend_id"), "self_link")
        .when(F.isnull("event_ts"), "missing_time")
    )
    changes = events.where(_IS_CHANGE_EVENT).withColumn("reason", reason)
    return changes.where("reason IS NOT NULL").distinct()


def get_latest_changes(events: DataFrame) -> DataFrame:
    """Return the latest valid add or remove event for each pair.

    The output includes `event_ts`, `event_id` and the resulting `are_friends` state.
    """
    latest_change = F.expr(
        "max(struct(event_ts, event_id, event_kind = 'add' AS are_friends)) AS last"
    )
    return (
        filter_valid_changes(events)
        .groupBy(*ordered_pair("user_id", "friend_id"))
        .agg(latest_change)
        .select(*PAIR_COLUMNS, "last.*")
    )
