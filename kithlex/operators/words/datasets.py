"""Per-dataset partitioning and word counts for a corpus.

Most words occur only once or twice per file, so map-side aggregation fills task memory while
barely reducing the shuffle. Lines are shuffled instead, with a bounded amount of text per task,
and each file's words are then counted within its partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlex.functions.tokens import Tokenizer
from kithlex.operators.skew import HotKeys, skew_join, spread, union_all
from kithlex.operators.words.counts import word_counts
from kithlex.settings import HOT_KEY_ROWS, TEXT_PER_TASK
from kithlex.storage.scratch import materialize, materialize_with_metrics


def partition_by_dataset(lines: DataFrame) -> list[DataFrame]:
    """Partition lines by `dataset`, moving datasets too large for a task to a second DataFrame."""
    max_bytes = TEXT_PER_TASK.get(lines.sparkSession)
    exceeds_limit = F.expr(
        f"n_bytes > {max_bytes} OR n_lines > {HOT_KEY_ROWS.get(lines.sparkSession)}"
    )
    sizes, metrics = materialize_with_metrics(
        lines.groupBy("dataset").agg(
            F.expr("sum(nvl(octet_length(line), 0) + 1) AS n_bytes"),
            F.expr("count(*) AS n_lines"),
        ),
        total=F.expr("nvl(sum(n_bytes), 0)"),
        n_large=F.count_if(exceeds_limit),
    )
    hot_keys = HotKeys()
    if metrics["n_large"]:
        hot_keys = HotKeys.find(
            sizes.where(exceeds_limit), ["dataset"], "n_bytes", above=0
        )
    is_oversized = hot_keys.holds(["dataset"])
    oversized_bytes = sum(hot_keys.loads.values())
    n_tasks = (metrics["total"] - oversized_bytes) // max_bytes
    partitioned = spread(lines.where(~is_oversized), "dataset", at_least=n_tasks)
    if not hot_keys:
        return [partitioned]
    return [
        partitioned,
        spread(lines.where(is_oversized), at_least=oversized_bytes // max_bytes),
    ]


def count_words_by_dataset(
    lines: DataFrame,
    tokenizer: Tokenizer | str = Tokenizer.SPACE,
    metadata: DataFrame | None = None,
) -> DataFrame:
    """Return the count `n` per `dataset` and `word`, left joining any `metadata` on `dataset`."""
    counts, *oversized_counts = (
        word_counts(df, tokenizer, by=["dataset"]) for df in partition_by_dataset(lines)
    )
    if metadata is not None:
        counts = counts.join(metadata.hint("shuffle_hash"), "dataset", "left")
        oversized_counts = [
            skew_join(materialize(df), metadata, ["dataset"], "left")
            for df in oversized_counts
        ]
    return union_all([counts, *oversized_counts])
