"""Incremental refresh of stored recommendations for users affected by friendship changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlex.functions.ids import PAIR_COLUMNS
from kithlex.incremental.friendships import (
    FRIENDSHIPS,
    bootstrap_friendships,
    write_events,
)
from kithlex.operators.friends.network import Network, get_users_and_friends
from kithlex.operators.friends.recommend import rank_by_mutual_friends
from kithlex.operators.friends.results import (
    collect_recommendation_lists,
    format_recommendations,
    resolve_user_ids,
)
from kithlex.storage.merge import replace_rows
from kithlex.storage.scratch import materialize_with_metrics
from kithlex.storage.store import Store, Table

RECOMMENDATIONS = Table(
    "recommendations", "user_id BIGINT, recommendations STRING", key=("user_id",)
)


def bootstrap_recommendations(store: Store, links: DataFrame) -> None:
    """Initialize friendships and recommendations from an edge table if they do not exist yet."""
    bootstrap_friendships(store, links)
    if not store.holds(RECOMMENDATIONS):
        with store.change():
            ranked = rank_by_mutual_friends(Network(store.read(FRIENDSHIPS)))
            store.write(
                RECOMMENDATIONS,
                format_recommendations(collect_recommendation_lists(ranked)),
            )


def refresh(store: Store, events: DataFrame) -> None:
    """Commit a batch of events, leaving `RECOMMENDATIONS` equal to a full recomputation.

    A friendship affects only the recommendations of its two users and their friends, so only
    those are recomputed, from the surrounding subgraph. If most users are affected, that
    subgraph is nearly the whole network, so extracting it is skipped.
    """
    with store.change():
        changed, metrics = materialize_with_metrics(
            write_events(store, events), n=F.count("*")
        )
        if not metrics["n"]:
            return
        unchanged = (
            store.read(FRIENDSHIPS)
            .select(PAIR_COLUMNS)
            .join(changed, PAIR_COLUMNS, "left_anti")
        )
        edges = unchanged.unionByName(changed.where("are_friends").select(PAIR_COLUMNS))
        endpoints = changed.selectExpr("explode(array(user_a, user_b)) AS user_id")
        affected_users, metrics = materialize_with_metrics(
            get_users_and_friends(edges, resolve_user_ids(store.spark, endpoints)),
            n=F.count("*"),
        )
        use_full_network = 2 * metrics["n"] > store.read(RECOMMENDATIONS).count()
        network = (
            Network(edges)
            if use_full_network
            else Network.around(edges, affected_users)
        )
        ranked = rank_by_mutual_friends(network, users=affected_users)
        updates = format_recommendations(collect_recommendation_lists(ranked))
        replace_rows(store, RECOMMENDATIONS, updates, among=affected_users)


def diff_recommendations(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return `user_id`, `old_list` and `new_list` where two `RECOMMENDATIONS` snapshots differ."""
    old = before.toDF("user_id", "old_list")
    new = after.toDF("user_id", "new_list")
    return old.join(new, "user_id", "full").where("NOT old_list <=> new_list")
