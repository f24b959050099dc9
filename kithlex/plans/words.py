"""Queries on the text corpus."""

from pyspark.sql import DataFrame, SparkSession

from kithlex.functions.tokens import Tokenizer
from kithlex.jobs.words import (
    count_words,
    write_engine_counts,
    write_word_report,
    write_word_tsv,
)
from kithlex.operators.skew import skew_join
from kithlex.operators.words import context, counts, profiles, sketches
from kithlex.operators.words.datasets import count_words_by_dataset
from kithlex.plans._inputs import book_lines, export_book_text_files
from kithlex.sources.downloads import get_latest_files_by_id, decode_files, decode_lines
from kithlex.sources.raw_files import write_raw_files
from kithlex.sources.tables import load, load_repartitioned, table_path, write_table
from kithlex.sources.text import read_lines, read_numbered_lines
from kithlex.storage.scratch import new_scratch_path


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the corpus as plain text files and read it back, including blank lines."""
    return read_lines(spark, export_book_text_files(spark, data_dir))


def corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each dataset's latest download into lines without storing them."""
    latest_files = get_latest_files_by_id(load(spark, data_dir, "book_files"))
    return decode_lines(latest_files, "dataset").drop("charset")


def text_decode_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each download as UTF-8, falling back to ISO-8859-1, and report the charset used."""
    return decode_files(load(spark, data_dir, "book_files"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words directly from the lines table, splitting on single spaces."""
    return counts.word_counts(book_lines(spark, data_dir))


def word_count_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in text files, splitting on single spaces and keeping empty tokens."""
    return count_words(spark, export_book_text_files(spark, data_dir))


def word_count_unicode_ws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in text files, splitting on Unicode whitespace."""
    return count_words(
        spark, export_book_text_files(spark, data_dir), Tokenizer.UNICODE_WS
    )


def word_count_ascii_ws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the lines table, splitting on ASCII whitespace."""
    return counts.word_counts(book_lines(spark, data_dir), Tokenizer.ASCII_WS)


def word_count_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words, ignoring case and punctuation."""
    return counts.word_counts(book_lines(spark, data_dir), Tokenizer.FOLDED)


def word_count_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per corpus file in one run, splitting on single spaces."""
    return count_words_by_dataset(book_lines(spark, data_dir))


def word_count_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the latest raw downloads, splitting on space and LF, and sort by word."""
    latest_files = get_latest_files_by_id(load(spark, data_dir, "book_files"))
    return counts.count_raw_words(latest_files).orderBy("word")


def word_count_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sorted `word<TAB>count` files for the corpus and read them back as numbered lines."""
    output_path = new_scratch_path(spark, "word-tsv")
    write_word_tsv(spark, export_book_text_files(spark, data_dir), output_path)
    return read_numbered_lines(spark, output_path)


def word_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sorted count-first report of the latest raw downloads and return numbered lines."""
    output_path = new_scratch_path(spark, "word-report")
    write_word_report(spark, table_path(data_dir, "book_files"), output_path)
    return read_numbered_lines(spark, output_path)


def corpus_folder_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest raw downloads to a directory tree and count words by each engine's rules."""
    # Name files by download ID, because a dataset name may not be a valid file name.
    latest_files = get_latest_files_by_id(
        load_repartitioned(spark, data_dir, "book_files")
    ).selectExpr(
        "*", "download_id || '.txt' AS name", "pmod(xxhash64(dataset), 16) AS shelf"
    )
    raw_dir = new_scratch_path(spark, "raw-files")
    path_expr = "concat_ws('/', shelf DIV 4, shelf % 4, name) AS path"
    write_raw_files(latest_files.selectExpr(path_expr, "file_bytes"), raw_dir)
    engine_counts = write_engine_counts(
        spark, raw_dir, new_scratch_path(spark, "engine-counts")
    )
    counts_by_file = engine_counts.withColumnRenamed("dataset", "name")
    dataset_lookup = latest_files["name", "dataset"]
    return skew_join(counts_by_file, dataset_lookup, ["name"]).select(
        engine_counts.columns
    )


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word counts and document frequencies, treating each multi-line text as a file."""
    return counts.count_document_words(load_repartitioned(spark, data_dir, "documents"))


def tokenizer_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words whose counts differ across the three tokenizers."""
    return counts.find_tokenizer_disagreements(book_lines(spark, data_dir))


def top_words_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent words in each file."""
    return profiles.get_top_words(book_lines(spark, data_dir))


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 words that best distinguish each file from the rest of the corpus."""
    return profiles.distinctive_words(book_lines(spark, data_dir))


def word_frequency_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the full vocabulary by frequency, with cumulative token coverage at each rank."""
    return profiles.rank_words_by_frequency(book_lines(spark, data_dir))


def dataset_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines, bytes, words and distinct words in each file."""
    return profiles.compute_dataset_sizes(book_lines(spark, data_dir))


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an inverted index mapping each word to the files and lines containing it."""
    index = context.inverted_index(book_lines(spark, data_dir))
    return write_table(index, new_scratch_path(spark, "index"))


def bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams, including those that span line breaks within a file."""
    return context.count_bigrams(book_lines(spark, data_dir))


def related_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's top 10 related words by line-level co-occurrence."""
    return context.related_words(book_lines(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (words making up at least 0.1% of the corpus) in fixed memory."""
    return sketches.estimate_frequent_words(book_lines(spark, data_dir))


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct word counts by load date."""
    return sketches.estimate_vocabulary_growth(book_lines(spark, data_dir))
