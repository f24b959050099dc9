"""Build partner messages (`handouts`), which send lists to their members, and explode them to pairs.

A message holds a `member`, an array of `partners`, a `weight` and a `pooled` strength. A pair's
strength is sum(`weight`) + max(`pooled`) over its messages. The array may contain the member
itself, whose first occurrence is ignored. A null weight marks the partners as excluded.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def build_partner_messages(
    df: DataFrame, partners: str, weight: str, pooled: str = "0"
) -> DataFrame:
    """Build a message for each row's `member` from the given SQL expressions."""
    return df.selectExpr(
        "member",
        f"{partners} AS partners",
        f"{weight} AS weight",
        f"{pooled} AS pooled",
    )


def every_pair(handouts: DataFrame) -> DataFrame:
    """Explode messages into rows of `member`, `partner`, `weight` and `pooled`."""
    # With a plain explode, Spark adds a size check before the shuffle that recomputes each array.
    return (
        _exclude_self_pairs(handouts)
        .selectExpr("member", "explode_outer(partners) AS partner", "weight", "pooled")
        .where("partner IS NOT NULL")
    )


def contenders(handouts: DataFrame, k: int) -> DataFrame:
    """Explode messages like `every_pair`, pruning partners that cannot be in a member's top `k`.

    Most partners occur only once, and so rank below every smaller partner with the same pooled
    strength. Sorting a member's partners finds these far more cheaply than aggregating does.
    Members with any weight above 1 are not pruned. Each member's messages must fit in one row.
    """
    member_window = Window.partitionBy("member")
    eligible_expr = (
        "array_except(partners, array_append(coalesce(barred, array()), member))"
    )
    kth_smallest_expr = f"get({eligible_expr}, {k - 1})"
    return (
        _exclude_self_pairs(handouts)
        .groupBy("member", "weight", "pooled")
        .agg(F.expr("sort_array(flatten(collect_list(partners))) AS partners"))
        .select(
            "*",
            F.max(F.when(F.isnull("weight"), F.col("partners")))
            .over(member_window)
            .alias("barred"),
            F.max("weight").over(member_window).alias("heaviest"),
        )
        .selectExpr(
            "*", f"if(weight = 1 AND heaviest = 1, {kth_smallest_expr}, NULL) AS cutoff"
        )
        .selectExpr("*", "posexplode_outer(partners) AS (position, partner)")
        .where(
            "partner <= coalesce(cutoff, partner)"
            " OR partner = get(partners, position - 1) OR partner = get(partners, position + 1)"
        )
        .select("member", "partner", "weight", "pooled")
    )


def _exclude_self_pairs(handouts: DataFrame) -> DataFrame:
    self_position_expr = "if(weight IS NULL, 0, int(array_position(partners, member)))"
    partners_expr = "slice(partners, 1, greatest(own - 1, 0)) || slice(partners, own + 1, size(partners))"
    return build_partner_messages(
        handouts.selectExpr("*", f"{self_position_expr} AS own"),
        partners_expr,
        "weight",
        "pooled",
    )
