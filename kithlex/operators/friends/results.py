"""Helpers for resolving target users and collecting ranked rows into recommendation lists."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlex.functions.ids import format_ids
from kithlex.storage.scratch import materialize

Users = DataFrame | Iterable[int]


def resolve_user_ids(spark: SparkSession, users: Users) -> DataFrame:
    """Return the distinct, non-null `user_id` values from a DataFrame or an iterable of ids.

    The result is materialized so that Spark knows its size and can broadcast it if it is small.
    """
    if not isinstance(users, DataFrame):
        users = spark.createDataFrame(
            [(user_id,) for user_id in users], "user_id BIGINT"
        )
    return materialize(users.select("user_id").dropna().distinct())


def collect_recommendation_lists(ranked: DataFrame) -> DataFrame:
    """Collect `candidate_id` into a `recommendations` array per `user_id`, sorted by `rec_rank`."""
    sorted_candidates = F.sort_array(
        F.collect_list(F.struct("rec_rank", "candidate_id"))
    )
    return ranked.groupBy("user_id").agg(
        sorted_candidates["candidate_id"].alias("recommendations")
    )


def format_recommendations(recommendation_lists: DataFrame) -> DataFrame:
    """Convert the `recommendations` array to a comma-separated string."""
    return recommendation_lists.withColumn(
        "recommendations", format_ids("recommendations")
    )
