"""Ranks, running totals and medians for groups of any size. Group keys must not be null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithlex.functions.ids import format_ids
from kithlex.operators.skew import skew_join
from kithlex.settings import task_count
from kithlex.storage.scratch import materialize

SortOrder = Sequence[Column | str]

PAGE_SIZE = 32


def top_k(
    df: DataFrame, by: Sequence[str], order: SortOrder, k: int, rank_col: str
) -> DataFrame:
    """Return the top `k` rows of each group, numbered from 1 in `rank_col`.

    Spark applies this limit within each task before the shuffle, so a task shuffles at most
    `k` rows per group, regardless of group size.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    top_rows = df.withColumn(rank_col, row_number).where(f"{rank_col} <= {k}")
    return top_rows.withColumn(rank_col, F.col(rank_col).cast("long"))


def assign_range_slices(
    df: DataFrame, by: Sequence[str], order: SortOrder
) -> DataFrame:
    """Range-partition rows into similarly sized slices and add the partition ID as `_slice`.

    A large group spans many slices. Range boundaries are sampled, so the result is
    materialized to give all downstream readers the same boundaries.
    """
    partitioned = df.repartitionByRange(task_count(df.sparkSession), *by, *order)
    return materialize(partitioned.withColumn("_slice", F.spark_partition_id()))


def add_running_totals(
    df: DataFrame, by: Sequence[str], order: SortOrder, **exprs: str
) -> DataFrame:
    """Add an inclusive running total within each group for each named SQL expression.

    The expression "1" gives row numbers. Each slice is summed independently, then offset by the
    totals of its group's preceding slices, so no task has to hold an entire group.
    """
    sliced = assign_range_slices(df, by, order)
    slice_keys = [*by, "_slice"]
    offset_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced.groupBy(slice_keys)
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in exprs.items()))
        .select(
            *slice_keys,
            *(
                F.sum(name).over(offset_window).alias(f"_before_{name}")
                for name in exprs
            ),
        )
        .dropna(subset=[f"_before_{name}" for name in exprs])
    )
    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(F.expr(expr)).over(running_window)
        + F.coalesce(f"_before_{name}", F.lit(0))
        for name, expr in exprs.items()
    }
    # Only a slice's first group can start in an earlier slice, so the broadcast holds at most
    # one offset row per task.
    with_totals = sliced.join(F.broadcast(offsets), slice_keys, "left").withColumns(
        totals
    )
    return with_totals.select(*df.columns, *exprs)


def join_top_members(
    requests: DataFrame, rankings: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join each request to the top `depth` members of every ranking that matches on `by`.

    `rankings` has `member` and its 1-based rank `place`; its other columns identify the ranking.
    A request row is repeated for each `page`, with that page's members in the array `head`.
    The cost scales with the requested depths rather than the lengths of the rankings.
    """
    ranking_keys = [
        name for name in rankings.columns if name not in ("member", "place")
    ]
    pages = rankings.groupBy(
        *ranking_keys, F.expr(f"(place - 1) div {PAGE_SIZE} AS page")
    ).agg(
        F.sort_array(F.collect_list(F.struct("place", "member")))["member"].alias(
            "head"
        )
    )
    page_requests = requests.selectExpr(
        "*", f"explode(sequence(0L, (depth - 1) div {PAGE_SIZE})) AS page"
    )
    page_length = F.expr(f"int(least(depth - page * {PAGE_SIZE}, {PAGE_SIZE}))")
    # Hint a sort-merge join: Spark's size estimate ignores the explode and could cause a broadcast.
    joined = skew_join(page_requests, pages.hint("merge"), [*by, "page"])
    return joined.withColumn("head", F.slice("head", 1, page_length))


def compute_medians(
    df: DataFrame, by: Sequence[str], value_col: str, row_id: str, name: str
) -> DataFrame:
    """Compute each group's `n_rows` and exact median (the mean of its one or two middle values).

    `row_id` is a unique tiebreaker that lets many equal values be split across slices.
    """
    sliced = assign_range_slices(
        df.select(*by, value_col, row_id), by, [value_col, row_id]
    )
    slice_keys = [*by, "_slice"]
    group_window = Window.partitionBy(*by)
    middle_slices = (
        sliced.groupBy(slice_keys)
        .agg(F.count("*").alias("n"))
        .withColumn("n_rows", F.sum("n").over(group_window))
        .withColumn(
            "before", F.sum("n").over(group_window.orderBy("_slice")) - F.col("n")
        )
        .where("n_rows BETWEEN 2 * before AND 2 * (before + n)")
    )
    row_number = F.col("before") + F.row_number().over(
        Window.partitionBy(*slice_keys).orderBy(value_col)
    )
    return (
        sliced.join(middle_slices, slice_keys)
        .withColumn("place", row_number)
        .where("2 * place BETWEEN n_rows AND n_rows + 2")
        .groupBy(*by, "n_rows")
        .agg(F.avg(value_col).alias(name))
    )


def concat_sorted_ids(id_col: str) -> Column:
    """Aggregate the IDs of a bounded-size group into an ascending, comma-separated string."""
    return format_ids(F.sort_array(F.collect_list(id_col)))


def concat_sorted_ids_parallel(
    df: DataFrame, by: Sequence[str], id_col: str, name: str
) -> DataFrame:
    """Compute `concat_sorted_ids` for large groups.

    Slices are sorted and formatted in parallel; only the resulting strings are merged into one row.
    """
    slice_strings = (
        assign_range_slices(df, by, [id_col])
        .groupBy(*by, "_slice")
        .agg(concat_sorted_ids(id_col).alias("text"))
    )
    sorted_strings = F.sort_array(F.collect_list(F.struct("_slice", "text")))["text"]
    return slice_strings.groupBy(*by).agg(F.array_join(sorted_strings, ",").alias(name))
