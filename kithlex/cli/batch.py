"""CLI commands for batch jobs and predefined queries."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from kithlex.cli.commands import CommandRegistry
from kithlex.functions.tokens import Tokenizer
from kithlex.jobs import friends, full_run, words
from kithlex.operators.friends import DEFAULT_TOP_K
from kithlex.operators.runs import compare_engines
from kithlex.plans.catalog import QUERIES
from kithlex.sources.tables import read_table

_LINE_TOKENIZERS = [
    str(tokenizer) for tokenizer in Tokenizer if tokenizer is not Tokenizer.SPACE_LF
]


def register_commands(registry: CommandRegistry) -> None:
    """Register the batch and query commands."""
    recommend_parser = registry.add("recommend", _recommend, "input", "output")
    recommend_parser.add_argument(
        "-k", type=int, default=DEFAULT_TOP_K, help="candidates for each user"
    )
    recommend_parser.add_argument(
        "--users", type=int, nargs="+", help="only these users' lists"
    )
    recommend_parser.add_argument(
        "--strict", action="store_true", help="fail on an invalid line"
    )
    registry.add("export-adjacency", _export_adjacency, "links", "output")

    count_parser = registry.add_printing("word-count", _word_count, "input")
    by_file_parser = registry.add_printing("word-count-by-file", _word_count_by_file)
    by_file_parser.add_argument("inputs", nargs="+")
    for parser in (count_parser, by_file_parser):
        parser.add_argument(
            "--tokenizer", choices=_LINE_TOKENIZERS, default=Tokenizer.SPACE
        )
    registry.add("word-tsv", _word_tsv, "input", "output")
    registry.add("word-report", _word_report, "input", "output")
    registry.add("count-folder", _write_engine_counts, "input", "output")

    registry.add_printing("compare-engines", _compare_engines, "run_log")
    path_args = ("texts", "downloads", "run_log", "adjacency", "output")
    registry.add("full-run", _full_run, *path_args).add_argument(
        "--stop-after", choices=full_run.JOBS
    )

    query_parser = registry.add_printing("query", _run_query)
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="%(choices)s"
    )
    query_parser.add_argument("data_dir")


def _recommend(spark: SparkSession, args: Namespace) -> None:
    """Write each user's top friend recommendations, overwriting existing output."""
    friends.recommend_friends(
        spark, args.input, args.output, k=args.k, users=args.users, strict=args.strict
    )


def _export_adjacency(spark: SparkSession, args: Namespace) -> None:
    """Write a Parquet edge table as adjacency text."""
    friends.export_adjacency(read_table(spark, args.links, "friend_links"), args.output)


def _word_count(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count words in a text file or directory."""
    return words.count_words(spark, args.input, args.tokenizer)


def _word_count_by_file(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count words per file across multiple text files."""
    return words.count_words_by_file(spark, args.inputs, args.tokenizer)


def _word_tsv(spark: SparkSession, args: Namespace) -> None:
    """Write sorted word counts as TSV files to a new directory."""
    words.write_word_tsv(spark, args.input, args.output)


def _word_report(spark: SparkSession, args: Namespace) -> None:
    """Write a sorted (count, word) report for raw files to a new directory."""
    words.write_word_report(spark, args.input, args.output)


def _write_engine_counts(spark: SparkSession, args: Namespace) -> None:
    """Write a directory's per-file word counts to a new table, using each engine's tokenizer."""
    words.write_engine_counts(spark, args.input, args.output)


def _compare_engines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare mean run times across engines in a Parquet run log."""
    return compare_engines(read_table(spark, args.run_log, "run_timings"))


def _full_run(spark: SparkSession, args: Namespace) -> None:
    """Run or resume the three word counts, the engine comparison and the recommender."""
    inputs = full_run.InputPaths(
        args.texts, args.downloads, args.run_log, args.adjacency
    )
    full_run.run_all(spark, inputs, args.output, args.stop_after)


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a data directory."""
    return QUERIES[args.name](spark, args.data_dir)
