"""Helpers for small test corpora. All texts defined here are synthetic, in every language."""

import os
import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import create_df, get_sample_data_dir

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "Two  Words",
    "\x00\x00 nul\x00bytes \x00",
    "It's they're I'll we'd 'S '' 'tis o'clock x'",
    "École école İstanbul ΟΔΟΣ J\u030c straße",
    "no break   wide\u3000\u3000blank \x85next\x1cfield\u200bzero",
    "日本語のテキスト 🙂🙂 👩\u200d👩\u200d👧 ٣٤٥ 12,345.67",
    "a<|endoftext|>b <|endoftext|> <|ENDOFTEXT|> <|startoftext|>.<|endoftext",
    "x" * 3000,
    "line\n\n\nbreaks  \n  and   spaces   ",
]

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = [
    *"row key_id key_hash bytes spans left batch range ids pool start length size digest".split(),
    *"first score found order slice count block tile turn rank query_id".split(),
]


def generate_text(seed: int, n_words: int, n_stems: int = 400) -> str:
    """Generate a text of random words, some containing non-ASCII characters."""
    rng = random.Random(seed)
    syllables = "ka lo mi né su tra ver ös the ing Qu zy".split()

    def build_word(stem_id: int) -> str:
        return "".join(syllables[stem_id // 12**i % 12] for i in range(1 + stem_id % 3))

    return " ".join(build_word(rng.randrange(n_stems)) for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for edit in range(n_edits):
        words[rng.randrange(len(words))] = f"new{seed}x{edit}"
    return " ".join(words)


def with_ids(texts: Iterable[str | None], start_id: int = 0) -> list[tuple]:
    """Return (id, text) rows with sequential IDs."""
    return list(enumerate(texts, start_id))


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = True
) -> DataFrame:
    """Create a documents DataFrame with up to 3 partitions and optional conflicting columns."""
    docs_df = create_df(spark, DOCUMENTS_SCHEMA, rows).coalesce(3)
    return docs_df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES * clashing}
    )


def split_words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace into UTF-8 words, lowercasing only ASCII letters."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def read_sample_rows(
    table_name: str, *columns: str, scale: str = "sf0.001"
) -> list[tuple]:
    """Read the given columns of a sample table as tuples, without using Spark."""
    table = pq.read_table(
        f"{get_sample_data_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def load_reference_tokenizer(filename: str) -> Tokenizer:
    """Load a tokenizer from TOKENIZER_DIR using the tokenizers library."""
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))
