"""Inverted indexes, bigrams and word co-occurrence. Words are split on ASCII whitespace."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithlex.functions.tokens import Tokenizer, split_words
from kithlex.operators.partners import Lists, best_partners
from kithlex.operators.ranking import concat_sorted_ids, add_running_totals
from kithlex.operators.skew import skew_join, lookup_join, spread, union_all
from kithlex.operators.words.datasets import partition_by_dataset
from kithlex.storage.scratch import materialize

INDEX_BLOCK_SIZE = 1_000
NUM_RELATED_WORDS = 10

# Line boundaries are merged in blocks of 2**16 line numbers, then in blocks of 2**40, and
# finally across the whole dataset. This limits each window partition to 2**24 rows.
_BOUNDARY_MERGE_SHIFTS = (16, 24)


def _words() -> Column:
    return split_words("line", Tokenizer.ASCII_WS)


def inverted_index(lines: DataFrame, block_size: int = INDEX_BLOCK_SIZE) -> DataFrame:
    """Build a posting list of line numbers for each `word` and `dataset`, split into blocks.

    Each row has a 1-based `block_no`, `n_lines`, and ascending, comma-separated `line_nos`.
    """
    keys = ["word", "dataset"]
    word = F.explode(F.array_distinct(_words()))
    postings, *oversized_postings = (
        df.select(word.alias("word"), "dataset", "line_no")
        for df in partition_by_dataset(lines)
    )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("line_no"))
    numbered_dfs = [postings.withColumn("place", row_number)]
    numbered_dfs += [
        add_running_totals(df, keys, ["line_no"], place="1")
        for df in oversized_postings
    ]
    return union_all(
        df.groupBy(*keys, F.expr(f"(place - 1) div {block_size} + 1 AS block_no")).agg(
            F.count("*").alias("n_lines"),
            concat_sorted_ids("line_no").alias("line_nos"),
        )
        for df in numbered_dfs
    )


def count_bigrams(lines: DataFrame) -> DataFrame:
    """Count bigrams, including those across line breaks, as `first_word`, `second_word` and `n`.

    Bigrams within a line need no sort. Only each line's first and last words are sorted, to find
    the bigrams that span lines.
    """
    tokenized = lines.select(
        "dataset", "line_no", F.explode(F.array(_words())).alias("words")
    )
    tokenized = tokenized.where("size(words) > 0")
    bigram_dfs = [
        tokenized.selectExpr(
            "words", "posexplode(words) AS (position, first_word)"
        ).selectExpr("first_word", "get(words, position + 1) AS second_word")
    ]
    segments = materialize(
        tokenized.selectExpr(
            "dataset",
            "line_no AS place",
            "words[0] AS opening",
            "element_at(words, -1) AS closing",
        )
    )
    for shift in _BOUNDARY_MERGE_SHIFTS:
        segments = segments.withColumn("run", F.shiftright("place", shift))
        bigram_dfs.append(_get_boundary_bigrams(segments, "dataset", "run"))
        segments = (
            segments.groupBy("dataset", "run")
            .agg(F.min_by("opening", "place"), F.max_by("closing", "place"))
            .toDF("dataset", "place", "opening", "closing")
        )
    bigram_dfs.append(_get_boundary_bigrams(segments, "dataset"))
    return (
        union_all(bigram_dfs)
        .where("second_word IS NOT NULL")
        .groupBy("first_word", "second_word")
        .agg(F.count("*").alias("n"))
    )


def _get_boundary_bigrams(segments: DataFrame, *partition_cols: str) -> DataFrame:
    """Pair the last word of each text segment with the first word of the next."""
    next_word = F.lead("opening").over(
        Window.partitionBy(*partition_cols).orderBy("place")
    )
    return segments.select(
        F.col("closing").alias("first_word"), next_word.alias("second_word")
    )


def related_words(lines: DataFrame, k: int = NUM_RELATED_WORDS) -> DataFrame:
    """Find the `k` other words that co-occur with each `word` on the most lines.

    Returns `related_rank`, `related_word` and `n_lines`. Reuses the friend recommender's pair
    counting, treating each line as a friend list. Words are dictionary-encoded as order-preserving
    integers, which are far cheaper to shuffle and sort than strings.
    """
    lines_with_ids = lines.select(
        "line", F.monotonically_increasing_id().alias("line_id")
    )
    word = F.explode(F.array_distinct(_words())).alias("word")
    postings = materialize(lines_with_ids.select("line_id", word))
    word_codes = materialize(
        add_running_totals(postings.groupBy("word").count(), [], ["word"], code="1")
    )
    encoded = lookup_join(postings, word_codes, "word", "count")
    word_sets = encoded.groupBy("line_id").agg(F.collect_list("code"))
    lists = Lists.from_arrays(spread(word_sets.drop("line_id").toDF("members")))
    partner_lookup = word_codes.selectExpr("code AS partner", "word AS related_word")
    return (
        skew_join(materialize(best_partners(lists, k)), partner_lookup, ["partner"])
        .join(word_codes.selectExpr("code AS member", "word"), "member")
        .selectExpr(
            "word", "rank AS related_rank", "related_word", "strength AS n_lines"
        )
    )
