"""Remove duplicate substrings from documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithlex.llm import documents
from kithlex.llm.documents import ROW_KEY
from kithlex.llm.repeats.merging import WINDOWS_PER_RANGE, merge_runs
from kithlex.llm.repeats.shards import search_shards
from kithlex.llm.repeats.sieve import WINDOWS_PER_CHUNK, find_candidate_regions
from kithlex.llm.repeats.suffix_array import MAX_LENGTH
from kithlex.llm.tasks import balanced_group_count, materialize, materialize_result


def repeated_spans(
    docs: DataFrame, width: int = 200, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Return `ROW_KEY` and the sorted, maximal `spans` for each row with repeated bytes.

    A byte is repeated if it lies in a `width`-byte substring that also occurs at another position,
    in the same document or a different one. Occurrences may overlap but never cross documents.
    """
    if width < 1 or max(shard_bytes, WINDOWS_PER_CHUNK + width) > MAX_LENGTH:
        raise ValueError(
            f"width must be positive, and a shard at most {MAX_LENGTH} bytes"
        )
    return materialize_result(
        docs.sparkSession,
        lambda: _merge_overlapping_spans(
            _find_duplicate_spans(docs, width, shard_bytes)
        ),
    )[0]


def remove_repeats(
    docs: DataFrame, width: int = 200, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the removed UTF-8 byte `spans` and the `kept` bytes per row.

    Every occurrence is removed, so duplicate rows of at least `width` bytes all end up empty.
    Null text is treated as empty, and text is searched in full regardless of length. Rows with
    null or duplicate IDs are processed normally. Other columns are ignored, and empty input
    returns no rows.
    """
    text_df = docs.select(documents.doc_id(), documents.text())
    return _with_spans(text_df, repeated_spans(text_df, width, shard_bytes)).select(
        "row.doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        "spans",
        _text_outside_spans(F.col("spans.start"), F.col("spans.stop"))
        .cast("binary")
        .alias("kept"),
    )


def strip_repeats(docs: DataFrame, width: int = 200) -> DataFrame:
    """Strip repeated spans from `text`, updating `n_chars` if present and keeping all columns.

    Characters partially covered by a span are removed entirely. Documents left empty are dropped.
    Documents without repeats, including those with null or empty text, pass through unchanged.
    """
    starts = F.transform("spans.start", lambda pos: _utf8_boundary(pos, -1))
    stops = F.transform("spans.stop", lambda pos: _utf8_boundary(pos, 1))
    stripped = F.col("row").withField("text", F.col("left"))
    if "n_chars" in docs.columns:
        n_chars = F.length("left").cast(docs.schema["n_chars"].dataType)
        stripped = stripped.withField("n_chars", n_chars)
    row = F.when(F.size("spans") == 0, F.col("row")).when(F.col("left") != "", stripped)
    return (
        _with_spans(docs, repeated_spans(docs, width))
        .withColumn("left", _text_outside_spans(starts, stops))
        .select(F.inline(F.array_compact(F.array(row))))
    )


def _find_duplicate_spans(docs: DataFrame, width: int, shard_bytes: int) -> DataFrame:
    regions, n_windows = find_candidate_regions(docs, width)
    n_ranges = balanced_group_count(docs.sparkSession, n_windows, WINDOWS_PER_RANGE)
    shard_results, _ = materialize(search_shards(regions, width, shard_bytes, n_ranges))
    cross_shard_spans = merge_runs(
        shard_results.select("range", "windows").dropna(), width
    )
    return cross_shard_spans.union(
        shard_results.select(cross_shard_spans.columns).dropna()
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans. A document has at most two input spans per byte."""
    window_spec = Window.partitionBy(ROW_KEY).orderBy("start")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("apart", F.col("start") > prev_max_stop)
        .withColumn("number", F.count_if("apart").over(window_spec))
        .groupBy(*ROW_KEY, "number")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
        .groupBy(ROW_KEY)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    return (
        documents.nest_with_row_key(docs)
        .join(spans, ROW_KEY, "left")
        .select(
            "row",
            F.coalesce("row.text", F.lit("")).cast("binary").alias("bytes"),
            F.coalesce("spans", F.array()).alias("spans"),
        )
    )


def _text_outside_spans(starts: Column, stops: Column) -> Column:
    """Concatenate the parts of the `bytes` column outside the spans, without validating UTF-8."""
    gaps = F.zip_with(
        F.array_prepend(stops, F.lit(0).cast("long")),
        F.array_append(starts, F.length("bytes").cast("long")),
        lambda start, stop: F.substring(
            "bytes", (start + 1).cast("int"), (stop - start).cast("int")
        ),
    )
    return F.array_join(gaps.cast("array<string>"), "")


def _utf8_boundary(position: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary in the given direction."""
    boundary = position + 3 * direction
    for distance in (2, 1, 0):
        candidate = position + distance * direction
        byte = F.substring("bytes", (candidate + 1).cast("int"), 1)
        boundary = F.when(
            byte.between(F.lit(b"\x80"), F.lit(b"\xbf")), boundary
        ).otherwise(candidate)
    return boundary
