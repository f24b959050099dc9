"""Word count operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlex.functions import charsets
from kithlex.functions.tokens import Tokenizer, split_lines, split_words


def explode_words(
    lines: DataFrame, tokenizer: Tokenizer | str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per word occurrence, with the `by` columns and `word`."""
    return lines.select(*by, F.explode(split_words("line", tokenizer)).alias("word"))


def word_counts(
    lines: DataFrame,
    tokenizer: Tokenizer | str = Tokenizer.SPACE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the occurrences of each `word` as `n`, grouped by the `by` columns."""
    return (
        explode_words(lines, tokenizer, by)
        .groupBy(*by, "word")
        .agg(F.count("*").alias("n"))
    )


def count_raw_words(raw_files: DataFrame) -> DataFrame:
    """Split `file_bytes` on every space and LF, and return each `word` with its count `n`.

    Carriage returns, tabs and byte-order marks are kept as part of the words.
    """
    token = F.explode(
        split_words(charsets.to_byte_string("file_bytes"), Tokenizer.SPACE_LF)
    )
    return count_and_decode_tokens(
        raw_files.select(token.alias("piece"), F.lit(1).alias("n"))
    )


def count_and_decode_tokens(tokens: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Decode the raw tokens in `piece` and sum `n` per `word`, grouped by the `by` columns.

    Tokens are decoded individually after aggregation, so only distinct tokens are decoded.
    """
    word = charsets.decoded(charsets.from_byte_string("piece"))
    return (
        tokens.groupBy(*by, "piece")
        .agg(F.sum("n").alias("n"))
        .where("n > 0")
        .groupBy(*by, word.alias("word"))
        .agg(F.sum("n").alias("n"))
    )


def count_document_words(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Return `word`, `n` and `n_documents` for multi-line documents, treating each as a file.

    Words are deduplicated within each document's row, so one shuffle produces both counts.
    """
    words = F.flatten(
        F.transform(
            split_lines(text_col), lambda line: split_words(line, Tokenizer.SPACE)
        )
    )
    return (
        documents.select(words.alias("words"))
        .selectExpr("posexplode(array(words, array_distinct(words))) AS (once, words)")
        .selectExpr("once", "explode(words) AS word")
        .groupBy("word")
        .agg(
            F.expr("count_if(once = 0) AS n"),
            F.expr("count_if(once = 1) AS n_documents"),
        )
    )


def find_tokenizer_disagreements(lines: DataFrame) -> DataFrame:
    """Find words whose `n_space`, `n_ascii_ws` and `n_unicode_ws` counts are not all equal.

    All three tokenizers split on spaces, so the text is read once and only its distinct
    space-separated tokens are split again by the finer-grained tokenizers.
    """
    tokenizers = [Tokenizer.SPACE, Tokenizer.ASCII_WS, Tokenizer.UNICODE_WS]
    retokenized = F.array(*(split_words("word", tokenizer) for tokenizer in tokenizers))
    return (
        word_counts(lines, Tokenizer.SPACE)
        .select("n", F.posexplode(retokenized).alias("rule", "words"))
        .selectExpr("n", "rule", "explode(words) AS word")
        .groupBy("word")
        .agg(
            *(
                F.expr(f"sum(if(rule = {i}, n, 0)) AS n_{tokenizer}")
                for i, tokenizer in enumerate(tokenizers)
            )
        )
        .where("n_space != n_ascii_ws OR n_space != n_unicode_ws")
    )
