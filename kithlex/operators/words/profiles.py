"""Rankings and summaries of word counts. Words are split on ASCII whitespace."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlex.functions.tokens import Tokenizer
from kithlex.operators.ranking import add_running_totals, top_k
from kithlex.operators.skew import lookup_join
from kithlex.operators.words.counts import word_counts
from kithlex.operators.words.datasets import count_words_by_dataset
from kithlex.storage.scratch import materialize, materialize_with_metrics

NUM_TOP_WORDS = 10


def _count_ascii_ws_words(lines: DataFrame) -> DataFrame:
    return count_words_by_dataset(lines, Tokenizer.ASCII_WS)


def get_top_words(lines: DataFrame, k: int = NUM_TOP_WORDS) -> DataFrame:
    """Return each dataset's `k` most frequent words, with `word_rank`, `n` and `word_share`."""
    counts = _count_ascii_ws_words(lines)
    totals = counts.groupBy("dataset").agg(F.sum("n").alias("total"))
    return (
        top_k(counts, ["dataset"], [F.desc("n"), "word"], k, "word_rank")
        .join(totals, "dataset")
        .selectExpr("dataset", "word_rank", "word", "n", "n / total AS word_share")
    )


def distinctive_words(lines: DataFrame, k: int = NUM_TOP_WORDS) -> DataFrame:
    """Return each dataset's top `k` words by TF-IDF.

    `score` is n * ln(datasets with words / `n_datasets`). Scores are compared to six decimal
    places, with ties broken by word.
    """
    counts = materialize(_count_ascii_ws_words(lines))
    total_datasets = counts.select("dataset").distinct().count()
    doc_frequencies = materialize(
        counts.groupBy("word").agg(F.count("*").alias("n_datasets"))
    )
    scored = lookup_join(counts, doc_frequencies, "word", "n_datasets").selectExpr(
        "*", f"n * ln({total_datasets} / n_datasets) AS score"
    )
    top_words = top_k(
        scored,
        ["dataset"],
        [F.expr("rint(score * 1e6)").desc(), "word"],
        k,
        "word_rank",
    )
    return top_words.select("dataset", "word_rank", "word", "n", "n_datasets", "score")


def rank_words_by_frequency(lines: DataFrame) -> DataFrame:
    """Return each `word` with its count `n`, `word_rank` and cumulative `coverage` of the text."""
    counts, metrics = materialize_with_metrics(
        word_counts(lines, Tokenizer.ASCII_WS), total=F.sum("n")
    )
    ranked = add_running_totals(
        counts, [], [F.desc("n"), "word"], word_rank="1", covered="n"
    )
    coverage = F.col("covered") / F.lit(metrics["total"]).cast("long")
    return ranked.select("word", "n", "word_rank", coverage.alias("coverage"))


def compute_line_totals(lines: DataFrame) -> DataFrame:
    """Compute each dataset's non-null line count `n_lines` and UTF-8 size `n_bytes`."""
    return lines.groupBy("dataset").agg(
        F.expr("count(line) AS n_lines"),
        F.expr("coalesce(sum(octet_length(line)), 0) AS n_bytes"),
    )


def compute_dataset_sizes(lines: DataFrame) -> DataFrame:
    """Extend `compute_line_totals` with `n_words`, `n_distinct` and `n_once` (words seen once)."""
    vocabulary_stats = (
        _count_ascii_ws_words(lines)
        .groupBy("dataset")
        .agg(
            F.expr("sum(n) AS n_words"),
            F.expr("count(*) AS n_distinct"),
            F.expr("count_if(n = 1) AS n_once"),
        )
    )
    return (
        compute_line_totals(lines).join(vocabulary_stats, "dataset", "left").fillna(0)
    )
