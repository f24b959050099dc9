"""Compute and serve recommendations from streams of adjacency lines and lookup requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from kithlex.incremental.recommendations import RECOMMENDATIONS
from kithlex.operators.friends.adjacency import recommend
from kithlex.operators.friends.results import format_recommendations
from kithlex.operators.skew import skew_join
from kithlex.sources.adjacency import get_rejected_lines, parse_valid_lists
from kithlex.sources.tables import SCHEMAS
from kithlex.storage.merge import replace_rows
from kithlex.storage.scratch import materialize
from kithlex.storage.store import Store, Table
from kithlex.streaming.sink import build_batch_writer

FRIEND_LISTS = Table("friend_lists", "user_id BIGINT, friends ARRAY<BIGINT>")
INVALID_LINES = Table("invalid_lines", "line STRING, reason STRING")
ANSWERS = Table("answers", f"{SCHEMAS['lookup_requests']}, recommendations STRING")


def keep_recommendations(lines: DataFrame, store: Store) -> DataStreamWriter:
    """Incrementally update `RECOMMENDATIONS` to match a batch run over all lines received.

    An adjacency line affects only its user and their listed friends, so only those users are
    recomputed. The lines themselves are stored as state, since they are far smaller than the
    counts for all pairs. Invalid lines are quarantined in `INVALID_LINES`.
    """

    def process_batch(batch: DataFrame) -> None:
        store.write(INVALID_LINES, get_rejected_lines(batch))
        new_lists = store.write(FRIEND_LISTS, parse_valid_lists(batch))
        user_ids = new_lists.selectExpr(
            "explode(array_append(friends, user_id)) AS user_id"
        )
        affected_users = materialize(user_ids.distinct())
        updates = recommend(
            store.read(FRIEND_LISTS).unionByName(new_lists), users=affected_users
        )
        replace_rows(
            store,
            RECOMMENDATIONS,
            format_recommendations(updates),
            among=affected_users,
        )

    return build_batch_writer(lines, store, process_batch)


def answer_lookups(
    requests: DataFrame, store: Store, served: Store
) -> DataStreamWriter:
    """Append one row per request to `ANSWERS`, using the `RECOMMENDATIONS` table in `served`.

    Users without recommendations get an empty string. Each micro-batch reads the latest
    snapshot, so another job can refresh the recommendations concurrently.
    """

    def process_batch(batch: DataFrame) -> None:
        requested_users = batch.select("user_id").distinct()
        recommendations = served.reopened().read(RECOMMENDATIONS, among=requested_users)
        store.write(
            ANSWERS, skew_join(batch, recommendations, ["user_id"], "left").fillna("")
        )

    return build_batch_writer(
        requests.dropDuplicates(["request_id"]), store, process_batch
    )
