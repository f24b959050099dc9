"""Monthly network growth and the share of it due to triadic closure."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithlex.functions.ids import PAIR_COLUMNS
from kithlex.functions.times import utc_date
from kithlex.operators.friends.links import get_dated_friendships
from kithlex.operators.friends.network import Network
from kithlex.operators.graph.triangles import get_triangle_edges
from kithlex.operators.skew import union_all
from kithlex.storage.scratch import materialize

# Sentinel start time in microseconds, so undated friendships sort before all dated ones.
_MIN_TIMESTAMP = -(2**63)


def compute_monthly_growth(links: DataFrame) -> DataFrame:
    """Return growth metrics for each UTC month with a new friendship, keyed by `month_start`.

    A friendship's introducers are the mutual friends both users added strictly earlier. Of the
    month's `n_new` friendships, `n_introduced` have at least one, and `mean_introducers` is the
    mean over all of them. `n_new_users` counts users who made their first friend. `n_friendships`
    and `n_users` are cumulative totals at month end. A friendship with any undated row is treated
    as predating all dated friendships.
    """
    start_micros = F.when(F.col("undated"), _MIN_TIMESTAMP).otherwise(
        F.unix_micros("since_ts")
    )
    friendships = materialize(
        get_dated_friendships(links).select(*PAIR_COLUMNS, start_micros.alias("began"))
    )
    # A triangle counts as an introduction for its newest edge, unless edges tie for newest.
    closure_counts = (
        get_triangle_edges(Network(friendships), friendships, "began")
        .selectExpr("sort_array(sides) AS sides")
        .where("sides[2].began > sides[1].began")
        .groupBy(F.expr("sides[2] AS side"))
        .count()
    )
    endpoints = friendships.selectExpr(
        "explode(array(user_a, user_b)) AS user_id", "began"
    )
    first_seen = endpoints.groupBy("user_id").agg(F.min("began").alias("began"))
    metric_columns = ["n_new", "n_introduced", "n_introducers", "n_new_users"]
    metric_dfs = [
        friendships.selectExpr("began", "1L", "0L", "0L", "0L"),
        closure_counts.selectExpr("side.began", "0L", "1L", "count", "0L"),
        first_seen.selectExpr("began", "0L", "0L", "0L", "1L"),
    ]
    month = F.trunc(
        utc_date(F.timestamp_micros(F.nullif("began", F.lit(_MIN_TIMESTAMP)))), "month"
    )
    # This unpartitioned window is small: one row per month, preceded by one for undated data.
    cumulative_window = Window.orderBy(F.asc_nulls_first("month_start"))
    return (
        union_all(df.toDF("began", *metric_columns) for df in metric_dfs)
        .groupBy(month.alias("month_start"))
        .agg(*(F.sum(name).alias(name) for name in metric_columns))
        .select(
            "month_start",
            "n_new",
            "n_introduced",
            F.try_divide("n_introducers", "n_new").alias("mean_introducers"),
            "n_new_users",
            F.sum("n_new").over(cumulative_window).alias("n_friendships"),
            F.sum("n_new_users").over(cumulative_window).alias("n_users"),
        )
        .where("month_start IS NOT NULL")
    )
