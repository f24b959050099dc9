"""Exact co-occurrence counting for long lists without enumerating all pairs.

Each member's memberships in its few longest lists are pooled and stored in `seats`. A pool is a
combination of long lists, with the members that have a pooled membership in all of them. Two
properties make pair enumeration unnecessary:

* The strength a pair gets from these lists (`pooled`) can be computed by comparing their pooled
  memberships. This is done wherever the pair is already generated for another reason.
* Partners that share only the same combination of lists have equal strength, so the top ones
  are the first in that pool's sort order. A member needs the first k from each of its pools,
  plus one for itself and one for each excluded partner.

Memberships beyond the `POOLED_LISTS` limit, those in a member's shortest long lists, are overflow
memberships. They are paired directly with the members of those lists, in bounded chunks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithlex.operators.partners.handouts import build_partner_messages
from kithlex.operators.ranking import join_top_members, add_running_totals
from kithlex.operators.skew import skew_join, spread
from kithlex.settings import POOLED_LISTS, SHORT_LIST_SIZE
from kithlex.storage.scratch import materialize, materialize_with_metrics

# Memberships compress so well that Spark, estimating from file size, would broadcast millions.
_MAX_BROADCAST_MEMBERSHIPS = 100_000


class Pools:
    """Pooled memberships and pools for the long lists in `Lists.long`."""

    def __init__(self, long: DataFrame):
        longest_first = Window.partitionBy("member").orderBy(
            F.desc("list_size"), "list_id"
        )
        is_pooled = F.row_number().over(longest_first) <= POOLED_LISTS.get(
            long.sparkSession
        )
        self._entries, metrics = materialize_with_metrics(
            spread(long, "member").withColumn("seated", is_pooled),
            any_loose=F.expr("bool_or(NOT seated)"),
            any_repeats=F.expr("bool_or(copies > 1)"),
        )
        self._any_loose = metrics["any_loose"]
        self._any_repeats = metrics["any_repeats"]
        memberships_agg = F.expr(
            "sort_array(collect_list(struct(list_id, copies, weight))) AS seats"
        )
        by_member = spread(self._entries.where("seated"), "member").groupBy("member")
        memberships, metrics = materialize_with_metrics(
            by_member.agg(memberships_agg), n=F.count("*")
        )
        self._seats = (
            memberships
            if metrics["n"] <= _MAX_BROADCAST_MEMBERSHIPS
            else memberships.hint("merge")
        )
        self._zero = f"CAST(0 AS {dict(long.dtypes)['weight']})"

    def short_list_handouts(self, short_lists: DataFrame) -> DataFrame:
        """Build messages sending each short list to its members, split by `pooled` strength."""
        lists_with_ids = short_lists.withColumn(
            "list_id", F.monotonically_increasing_id()
        )
        entries = lists_with_ids.selectExpr(
            "list_id", "weight", "explode(members) AS member"
        )
        lists = self._in_sections(entries, "list_id")
        strength_groups = self._split_by_strength(
            lists.selectExpr("*", "inline(sections)")
        )
        strength_groups = materialize(
            strength_groups.select("members", "partners", "weight", "pooled")
        )
        recipients = strength_groups.withColumn("member", F.explode("members"))
        return build_partner_messages(recipients, "partners", "weight", "pooled")

    def bar_handouts(self, exclusions: DataFrame) -> DataFrame:
        """Build one null-weight message per excluded pair, with the pair's `pooled` strength."""
        pairs = exclusions.selectExpr("member", "explode(partners) AS partner")
        partner_memberships = self._seats.toDF("partner", "their_seats")
        pairs = skew_join(pairs, self._seats, ["member"], "left")
        pairs = skew_join(materialize(pairs), partner_memberships, ["partner"], "left")
        return build_partner_messages(
            pairs, "array(partner)", "NULL", self._strength("their_seats")
        )

    def nominations(
        self, k: int, exclusions: DataFrame | None, member_filter: DataFrame | None
    ) -> DataFrame:
        """Build zero-weight messages that include each member's top `k` partners within its pools.

        A candidate is scored on that pool's lists only. If the pair shares more lists, the
        candidate is either fully scored in the larger pool or outranked there by k others.
        """
        ranked_members = _explode_pools(self._seats).withColumnRenamed(
            "seats", "their_seats"
        )
        ranked_members = add_running_totals(
            ranked_members, ["pool", "their_seats"], ["member"], place="1"
        )
        targets = (
            self._seats
            if member_filter is None
            else self._seats.join(member_filter, "member", "left_semi")
        )
        if exclusions is None:
            targets = targets.withColumn("n_barred", F.lit(0))
        else:
            exclusion_counts = exclusions.groupBy("member").agg(
                F.sum(F.size("partners")).alias("n_barred")
            )
            targets = targets.join(exclusion_counts, "member", "left")
        targets = targets.selectExpr(
            "member", "seats", f"{k + 1} + coalesce(n_barred, 0) AS depth"
        )
        candidates = join_top_members(
            _explode_pools(materialize(targets)), ranked_members, ["pool"]
        )
        return materialize(
            build_partner_messages(
                candidates, "head", "0", self._strength("their_seats")
            )
        )

    def leftovers(self) -> list[DataFrame]:
        """Build messages for the long-list pairs that pooling misses: self-pairs and overflow pairs."""
        message_dfs = []
        if self._any_repeats:
            repeated = self._entries.where("copies > 1")
            self_weight_expr = "weight * copies * (copies - 1)"
            message_dfs.append(
                build_partner_messages(
                    repeated, "array(member, member)", self_weight_expr
                )
            )
        if self._any_loose:
            message_dfs.append(self._loose_meetings())
        return message_dfs

    def company(self) -> DataFrame:
        """Return terms `n` that sum, per `member`, to the number of others sharing a pool with it.

        The union of a member's lists is counted by inclusion-exclusion over its pools.
        """
        members = _explode_pools(self._seats).select("member", "pool")
        pool_sizes = members.groupBy("pool").agg((F.count("*") - 1).alias("n_others"))
        return skew_join(members, pool_sizes, ["pool"]).selectExpr(
            "member", "if(size(pool) % 2 = 1, n_others, -n_others) AS n"
        )

    def _loose_meetings(self) -> DataFrame:
        """Build messages by joining each overflow membership to every chunk of its list."""
        chunk_size = SHORT_LIST_SIZE.get(self._entries.sparkSession)
        entries = self._entries.selectExpr(
            "*", f"int(ceil(list_size / {chunk_size})) AS n_chunks"
        )
        chunked = entries.selectExpr(
            "member",
            "list_id",
            "pmod(hash(member), n_chunks) AS chunk",
            "seated AS they_are_seated",
            "copies AS their_copies",
        )
        chunks = materialize(self._in_sections(chunked, "list_id", "chunk")).hint(
            "merge"
        )
        overflow = spread(entries.where("NOT seated").join(self._seats, "member"))
        replicated = overflow.selectExpr(
            "*", "explode(sequence(0, n_chunks - 1)) AS chunk"
        )
        matches = self._split_by_strength(
            skew_join(replicated, chunks, ["list_id", "chunk"])
        )
        # Only overflow members drive the join, so emit the reverse pairs for pooled members.
        reverse_matches = matches.where("they_are_seated").withColumnRenamed(
            "member", "visitor"
        )
        reverse_matches = reverse_matches.withColumn("member", F.explode("partners"))
        weight_expr = "weight * copies * their_copies"
        return build_partner_messages(
            matches, "partners", weight_expr, "pooled"
        ).unionByName(
            build_partner_messages(
                reverse_matches, "array(visitor)", weight_expr, "pooled"
            )
        )

    def _in_sections(self, entries: DataFrame, *partition_columns: str) -> DataFrame:
        """Return one row per bounded group, with `sections` of `members` that have equal `seats`."""
        group_columns = entries.drop("member").columns
        return (
            spread(
                skew_join(entries, self._seats, ["member"], "left"), *partition_columns
            )
            .groupBy(*group_columns, "seats")
            .agg(F.collect_list("member").alias("members"))
            .groupBy(*group_columns)
            .agg(F.collect_list(F.struct("seats", "members")).alias("sections"))
        )

    def _split_by_strength(self, df: DataFrame) -> DataFrame:
        """Explode each row by the distinct `pooled` strengths between its `seats` and `sections`.

        `partners` holds the members of all sections with that strength.
        """
        strengths_expr = (
            f"transform(sections, section -> {self._strength('section.seats')})"
        )
        partners_expr = (
            "flatten(filter(sections, (section, i) -> strengths[i] = pooled).members)"
        )
        return (
            df.selectExpr("*", f"{strengths_expr} AS strengths")
            .selectExpr("*", "explode(array_distinct(strengths)) AS pooled")
            .selectExpr("*", f"{partners_expr} AS partners")
        )

    def _strength(self, partner_memberships: str) -> str:
        """Return SQL for the weighted co-occurrence count of `seats` and `partner_memberships`."""
        return f"""coalesce(
            aggregate(seats, {self._zero}, (total, ours) -> aggregate(
                filter({partner_memberships}, theirs -> theirs.list_id = ours.list_id),
                total,
                (so_far, theirs) -> so_far + ours.weight * ours.copies * theirs.copies)),
            0)"""


def _explode_pools(memberships: DataFrame) -> DataFrame:
    """Emit one row per non-empty subset of `seats`, with the subset's list ids as `pool`."""
    return (
        memberships.selectExpr(
            "*", "explode(sequence(1, shiftleft(1, size(seats)) - 1)) AS choice"
        )
        .withColumn(
            "seats", F.expr("filter(seats, (seat, i) -> bit_get(choice, i) = 1)")
        )
        .withColumn("pool", F.col("seats.list_id"))
        .drop("choice")
    )
