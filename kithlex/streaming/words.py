"""Streaming word counts over lines of text. Late data is never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kithlex.functions.times import utc_date
from kithlex.functions.tokens import Tokenizer
from kithlex.operators.ranking import top_k
from kithlex.operators.words.counts import explode_words, word_counts
from kithlex.storage.store import Store, Table
from kithlex.streaming.sink import build_batch_writer, build_upsert_writer

DAILY_TOP_N = 20

RUNNING_COUNTS = Table(
    "running_counts", "word STRING, n BIGINT, first_seen_ts TIMESTAMP", key=("word",)
)
DAILY_TOP_WORDS = Table(
    "daily_top_words",
    "load_date DATE, word_rank BIGINT, word STRING, n BIGINT",
    key=("load_date", "word_rank"),
    n_lookup_columns=1,
)


def keep_word_counts(lines: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert each space-delimited word's count and earliest `loaded_ts` into `RUNNING_COUNTS`."""
    counts = (
        explode_words(lines, Tokenizer.SPACE, by=["loaded_ts"])
        .groupBy("word")
        .agg(F.count("*").alias("n"), F.min("loaded_ts").alias("first_seen_ts"))
    )
    return build_upsert_writer(counts, store, RUNNING_COUNTS)


def keep_daily_top_words(
    lines: DataFrame, store: Store, k: int = DAILY_TOP_N
) -> DataStreamWriter:
    """Maintain the `k` most frequent words per UTC day in `DAILY_TOP_WORDS`.

    Counts only increase, so it is enough to rerank the day's previous top `k` together with
    the words whose counts changed in the micro-batch.
    """

    def rerank(updated_counts: DataFrame) -> None:
        prev_top = store.read(
            DAILY_TOP_WORDS, among=updated_counts.select("load_date").distinct()
        )
        candidates = (
            updated_counts.unionByName(prev_top.drop("word_rank"))
            .groupBy("load_date", "word")
            .agg(F.max("n").alias("n"))
        )
        ranked = top_k(candidates, ["load_date"], [F.desc("n"), "word"], k, "word_rank")
        store.write(DAILY_TOP_WORDS, ranked)

    dated = lines.where("loaded_ts IS NOT NULL").withColumn(
        "load_date", utc_date("loaded_ts")
    )
    return build_batch_writer(
        word_counts(dated, Tokenizer.ASCII_WS, by=["load_date"]), store, rerank
    )
