"""Sketch-based estimates whose memory use is independent of vocabulary size.

Words are split on ASCII whitespace.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithlex.functions.times import utc_date
from kithlex.functions.tokens import Tokenizer
from kithlex.operators.words.counts import explode_words

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
VOCABULARY_SKETCH_BITS = 14

# A frequent-items sketch of capacity m has a maximum error of this factor * total count / m.
_SKETCH_ERROR_FACTOR = 2.625

# Number of per-task sketches combined in each intermediate merge before the final merge.
_MERGE_FAN_IN = 512


def estimate_frequent_words(
    lines: DataFrame, share: float = 1e-3, error: float = 1e-4
) -> DataFrame:
    """Estimate counts for all words with a relative frequency of at least `share`.

    Returns `word`, `est_n` and the exact `n_total`. `est_n` is within `error * n_total` of the
    true count, and no word with a relative frequency below `share - 2 * error` is reported.
    """
    if not 0 < 2 * error < share:
        raise ValueError("error must be positive and less than half of share")
    max_words = math.ceil(1 / (share - 2 * error))
    capacity = max(math.ceil(_SKETCH_ERROR_FACTOR / error), max_words)
    sketches = (
        explode_words(lines, Tokenizer.ASCII_WS)
        .groupBy(F.expr(f"spark_partition_id() div {_MERGE_FAN_IN}"))
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {capacity}) AS sketch"),
            F.expr("count(*) AS n"),
        )
    )
    # Without a grouping key, the merge fails in any task that has no sketch to merge.
    return (
        sketches.groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch"),
            F.expr("sum(n) AS n_total"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_words})) AS (word, est_n)",
            "n_total",
        )
        .where(f"est_n >= {share - error}D * n_total")
    )


def estimate_vocabulary_growth(lines: DataFrame) -> DataFrame:
    """Compute `n_words`, `est_distinct` and `est_distinct_so_far` for each UTC `load_date`.

    The cumulative union processes only one fixed-size sketch per day.
    """
    dated_lines = lines.where("loaded_ts IS NOT NULL").withColumn(
        "load_date", utc_date("loaded_ts")
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("load_date"))
    return (
        explode_words(dated_lines, Tokenizer.ASCII_WS, by=["load_date"])
        .groupBy("load_date")
        .agg(
            F.count("*").alias("n_words"),
            F.hll_sketch_agg(F.xxhash64("word"), VOCABULARY_SKETCH_BITS).alias(
                "sketch"
            ),
        )
        .select(
            "load_date",
            "n_words",
            F.hll_sketch_estimate("sketch").alias("est_distinct"),
            F.hll_sketch_estimate(cumulative_sketch).alias("est_distinct_so_far"),
        )
    )
