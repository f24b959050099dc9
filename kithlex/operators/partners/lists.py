"""Input lists for co-occurrence counting."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlex.operators.skew import spread
from kithlex.settings import PARTNERS_PER_TASK, SHORT_LIST_SIZE
from kithlex.storage.scratch import materialize, materialize_with_metrics

# Up to this length, exploding duplicate lists is cheaper than deduplicating them.
_DEDUPLICATION_THRESHOLD = 32


@dataclass(frozen=True)
class Lists:
    """Weighted lists of members. A member is a non-null value of any sortable type.

    Attributes:
        short: one row per short list, with the array `members` and a positive `weight`.
        long: one row per distinct member of each long list, with `list_id`, `list_size`,
            `weight`, `member` and its occurrence count `copies`; None if there are no long lists.
        barred: rows of a `member` and an array of `partners` to exclude from its results.
        max_load: an upper bound on the partner occurrences for any one member, if known.
    """

    short: DataFrame
    long: DataFrame | None = None
    barred: DataFrame | None = None
    max_load: int | None = None

    @staticmethod
    def sizes(column: str) -> dict[str, Column]:
        """Return the size aggregates of a non-null array column, used for planning in `from_arrays`."""
        size = F.size(column).cast("long")
        max_copies = size - F.size(F.array_distinct(column)) + 1
        return {"longest": F.max(size), "max_load": F.sum(size * max_copies)}

    @classmethod
    def from_arrays(
        cls, df: DataFrame, size_metrics: Mapping[str, int] | None = None
    ) -> "Lists":
        """Build lists of weight 1 from the array column `members`.

        If there is an `owner` column, an owner and its list's members are excluded as partners.
        The input is materialized first, unless the caller has already done so and passes the
        values of `sizes` as `size_metrics`.
        """
        spark, size = df.sparkSession, F.size("members")
        materialized, metrics = (
            (df, size_metrics)
            if size_metrics
            else materialize_with_metrics(df, **cls.sizes("members"))
        )
        max_load = metrics["max_load"] or 0
        max_short_size = SHORT_LIST_SIZE.get(spark)
        has_long_lists = (metrics["longest"] or 0) > max_short_size

        short = materialized.where(size > 1).selectExpr("members", "1L AS weight")
        long = None
        if has_long_lists or max_load > PARTNERS_PER_TASK.get(spark):
            should_deduplicate = size > min(_DEDUPLICATION_THRESHOLD, max_short_size)
            merged = _merge_duplicate_lists(short.where(should_deduplicate))
            merged_short = merged.where(size <= max_short_size).drop("list_id")
            short = short.where(~should_deduplicate).unionByName(merged_short)
            long = (
                _entries(merged.where(size > max_short_size))
                if has_long_lists
                else None
            )
        return cls(
            short,
            long,
            (
                _build_exclusions(materialized)
                if "owner" in materialized.columns
                else None
            ),
            max_load,
        )

    def barring(self, exclusions: DataFrame) -> "Lists":
        """Return a copy with `exclusions` appended to `barred`."""
        all_exclusions = (
            exclusions if self.barred is None else self.barred.unionByName(exclusions)
        )
        return replace(self, barred=all_exclusions, max_load=None)


def _merge_duplicate_lists(lists: DataFrame) -> DataFrame:
    """Deduplicate lists, summing their weights, and assign each a `list_id`."""
    grouped = lists.groupBy(F.sort_array("members").alias("members"))
    merged = spread(grouped.agg(F.sum("weight").alias("weight")))
    return materialize(merged.withColumn("list_id", F.monotonically_increasing_id()))


def _entries(lists: DataFrame) -> DataFrame:
    return (
        lists.withColumn("list_size", F.size("members"))
        .withColumn("member", F.explode("members"))
        .groupBy("list_id", "list_size", "weight", "member")
        .agg(F.count("*").alias("copies"))
    )


def _build_exclusions(owned_lists: DataFrame) -> DataFrame:
    return owned_lists.selectExpr("owner AS member", "members AS partners").unionByName(
        owned_lists.selectExpr("explode(members) AS member", "array(owner) AS partners")
    )
