"""File-based word count jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlex.functions.tokens import Tokenizer, split_words
from kithlex.operators.words.counts import (
    count_and_decode_tokens,
    count_raw_words,
    word_counts,
)
from kithlex.sources.downloads import (
    get_latest_files_by_id,
    is_parquet_table,
    read_downloads,
    find_superseded_downloads,
)
from kithlex.sources.raw_files import read_raw_tokens
from kithlex.sources.tables import write_table
from kithlex.sources.text import many_files_per_task, read_corpus, read_lines
from kithlex.sources.word_counts import write_report, write_tsv
from kithlex.storage import files


def count_words(
    spark: SparkSession, input_path: str, tokenizer: Tokenizer | str = Tokenizer.SPACE
) -> DataFrame:
    """Return word counts (`word`, `n`) for a text file, or aggregated over a directory."""
    return word_counts(read_lines(spark, input_path), tokenizer)


def count_words_by_file(
    spark: SparkSession,
    input_paths: list[str],
    tokenizer: Tokenizer | str = Tokenizer.SPACE,
) -> DataFrame:
    """Return per-file word counts (`dataset`, `word`, `n`); `dataset` is the file's base name."""
    return word_counts(read_corpus(spark, input_paths), tokenizer, by=["dataset"])


def write_word_tsv(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Tokenize on ASCII whitespace and write sorted `word<TAB>n` files to a new directory."""
    files.require_not_exists(spark, output_path)
    write_tsv(count_words(spark, input_path, Tokenizer.ASCII_WS), output_path)


def write_word_report(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Tokenize raw files on space and LF and write a sorted (count, word) report.

    Accepts any input supported by `read_downloads`. Files are deduplicated by name, keeping the
    latest. Large raw files are split across tasks.
    """
    files.require_not_exists(spark, output_path)
    downloads = read_downloads(spark, input_path)
    if is_parquet_table(input_path):
        counts = count_raw_words(get_latest_files_by_id(downloads))
    else:
        counts = count_and_decode_tokens(
            read_raw_tokens(
                spark, input_path, skip=find_superseded_downloads(downloads)
            )
        )
    write_report(counts, output_path)


def write_engine_counts(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Count words in every file under a directory using each run-log engine's tokenizer.

    Writes and returns a new table: `dataset` (file base name), `engine`, `word` and `n`. `spark`
    splits decoded lines on every space and `hadoop` on runs of ASCII whitespace; `linux` splits
    raw bytes on every space and LF. Files may be of any size, in UTF-8, ISO-8859-1 or both.
    """
    files.require_not_exists(spark, output_path)
    # Pre-aggregate space-delimited tokens so that only distinct ones are re-tokenized.
    tokens_by_engine = F.create_map(
        F.lit("spark"),
        F.array("word"),
        F.lit("hadoop"),
        split_words("word", Tokenizer.ASCII_WS),
    )
    text_counts = (
        count_words_by_file(spark, [input_path])
        .select("dataset", "n", F.explode(tokens_by_engine).alias("engine", "words"))
        .withColumn("word", F.explode("words"))
        .groupBy("dataset", "engine", "word")
        .agg(F.sum("n").alias("n"))
    )
    raw_tokens = read_raw_tokens(spark, input_path)
    raw_counts = count_and_decode_tokens(raw_tokens, by=["dataset"]).withColumn(
        "engine", F.lit("linux")
    )
    with many_files_per_task(spark):
        return write_table(text_counts.unionByName(raw_counts), output_path)
