"""Aggregate co-occurring partners for each member.

Each short list is sent as an array to all of its members. A single shuffle of these compact
messages co-locates a member's data, so its pairs are exploded, aggregated and ranked within one
task and are never shuffled. Messages for skewed members are instead exploded in their source
partitions and aggregated by pair, with partial aggregation before the shuffle.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlex.operators.partners.handouts import (
    contenders,
    every_pair,
    build_partner_messages,
)
from kithlex.operators.partners.lists import Lists
from kithlex.operators.partners.pools import Pools
from kithlex.operators.ranking import SortOrder, top_k
from kithlex.operators.skew import HotKeys, spread, union_all
from kithlex.settings import PARTNERS_PER_TASK
from kithlex.storage.scratch import materialize, materialize_with_metrics

# Column types of `Lists.short` that `contenders` supports: primitive members and integer weights.
_FILTERABLE_TYPES = ({"array<bigint>", "bigint"}, {"array<string>", "bigint"})

# Number of salt buckets for overflow hot keys, which are too numerous to inline in a query plan.
_HOT_KEY_SALTS = 32


def best_partners(
    lists: Lists,
    k: int,
    *,
    order: SortOrder | None = None,
    only: DataFrame | None = None,
) -> DataFrame:
    """Return each member's top `k` partners, excluding the pairs in `lists.barred`.

    The output columns are `member`, `rank`, `partner` and `strength`. Strength counts ordered
    pairs of positions, so a member that appears twice in a list is its own partner with twice
    that list's weight.

    Args:
        order: Partner sort order. Defaults to strength descending, then partner. Higher
            strength must never rank a partner later, and ties in strength must be broken
            by partner ascending.
        only: DataFrame whose `member` column restricts which members get results.
    """
    pools = None if lists.long is None else Pools(lists.long)
    message_dfs = _build_pair_messages(lists, pools)
    if pools is not None:
        message_dfs.append(pools.nominations(k, lists.barred, only))
    if lists.barred is not None:
        message_dfs.append(
            build_partner_messages(lists.barred, "partners", weight="NULL")
        )
    is_filterable = {dtype for _, dtype in lists.short.dtypes} in _FILTERABLE_TYPES
    expand = partial(contenders, k=k) if is_filterable else every_pair
    order = order or [F.desc("strength"), "partner"]
    top_partners = union_all(
        top_k(pairs.where("NOT barred"), ["member"], order, k, "rank")
        for pairs in _build_pair_tables(
            union_all(message_dfs), lists.max_load, expand, only
        )
    )
    return top_partners.select("member", "rank", "partner", "strength")


def partner_counts(lists: Lists) -> DataFrame:
    """Count the distinct, non-excluded partners of each `member` as `n_partners`."""
    pools = None if lists.long is None else Pools(lists.long)
    message_dfs = _build_pair_messages(lists, pools)
    if lists.barred is not None and pools is not None:
        message_dfs.append(pools.bar_handouts(lists.barred))
    elif lists.barred is not None:
        message_dfs.append(
            build_partner_messages(lists.barred, "partners", weight="NULL")
        )
    # `Pools.company` already counts pooled pairs, so they only change the total if excluded.
    partial_counts = [
        pairs.selectExpr("member", "bigint(NOT barred) - bigint(pooled > 0) AS n")
        for pairs in _build_pair_tables(
            union_all(message_dfs), lists.max_load, every_pair
        )
    ]
    if pools is not None:
        partial_counts.append(pools.company())
    return (
        union_all(partial_counts).groupBy("member").agg(F.sum("n").alias("n_partners"))
    )


def _build_pair_messages(lists: Lists, pools: Pools | None) -> list[DataFrame]:
    """Build partner messages for all explicitly enumerated pairs."""
    if pools is not None:
        return [pools.short_list_handouts(lists.short), *pools.leftovers()]
    return [
        build_partner_messages(
            lists.short.withColumn("member", F.explode("members")), "members", "weight"
        )
    ]


def _build_pair_tables(
    messages: DataFrame,
    max_load: int | None,
    expand_unskewed: Callable[[DataFrame], DataFrame],
    only: DataFrame | None = None,
) -> list[DataFrame]:
    """Build aggregated pair DataFrames for disjoint sets of members.

    Each has `member`, `partner`, `strength`, `pooled` and `barred`. They are returned separately
    to preserve their partitioning. `expand_unskewed` is applied to members that receive a
    bounded number of partners.
    """
    hot_keys, overflow_members = _find_skewed_members(messages, max_load)
    is_hot = hot_keys.holds(["member"])
    if only is not None:
        messages = hot_keys.join(messages, only, ["member"], "left_semi")
    skewed_dfs = [messages.where(is_hot)] if hot_keys else []
    messages = messages.where(~is_hot)
    if overflow_members is not None:
        with_loads = _attach_member_loads(messages, overflow_members)
        messages = with_loads.where("load IS NULL")
        skewed_dfs.append(with_loads.where("load IS NOT NULL"))
    partitioned = spread(messages, "member")
    # Processing members in order keeps the hash table and the later sort in the CPU cache.
    unskewed_pairs = expand_unskewed(partitioned.sortWithinPartitions("member"))
    return [
        _aggregate_pair_strengths(pairs)
        for pairs in (unskewed_pairs, *map(every_pair, skewed_dfs))
    ]


def _find_skewed_members(
    messages: DataFrame, max_load: int | None
) -> tuple[HotKeys, DataFrame | None]:
    """Find members that receive more partners than the per-task limit.

    Returns the most skewed members as `HotKeys`. If they do not all fit, the second value has
    the `member` and `load` of every skewed member; otherwise it is None.
    """
    limit = PARTNERS_PER_TASK.get(messages.sparkSession)
    if max_load is not None and max_load <= limit:
        return HotKeys(), None
    loads = messages.groupBy("member").agg(F.expr("sum(size(partners)) AS load"))
    skewed, metrics = materialize_with_metrics(
        loads.where(f"load > {limit}"), n=F.count("*")
    )
    hot_keys = (
        HotKeys.find(skewed, ["member"], "load", above=limit)
        if metrics["n"]
        else HotKeys()
    )
    return hot_keys, skewed if metrics["n"] > len(hot_keys.loads) else None


def _attach_member_loads(messages: DataFrame, member_loads: DataFrame) -> DataFrame:
    """Add `load` to skewed members' messages, salting the join to spread them across tasks."""
    salted = messages.withColumn(
        "salt", F.pmod(F.hash("partners"), F.lit(_HOT_KEY_SALTS))
    )
    replicated = member_loads.withColumn(
        "salt", F.explode(F.lit(list(range(_HOT_KEY_SALTS))))
    )
    return materialize(salted.join(replicated, ["member", "salt"], "left").drop("salt"))


def _aggregate_pair_strengths(pairs: DataFrame) -> DataFrame:
    pooled_expr = "if(member = partner, 0, max(pooled))"
    return pairs.groupBy("member", "partner").agg(
        F.expr(f"sum(weight) + {pooled_expr} AS strength"),
        F.expr(f"{pooled_expr} AS pooled"),
        F.expr("bool_or(weight IS NULL) AS barred"),
    )
