"""Text encoding for tokenizers that use an end-of-word suffix and discard whitespace.

These encode words independently, so each distinct word is passed to the tokenizers library once.
"""

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kithlex.llm.arrays import Ragged
from kithlex.llm.tasks import make_sliced_udf
from kithlex.llm.word_cache import BATCH_BYTES, ID_TYPE, WordCache, broadcast_tokenizer
from kithlex.llm.words import is_whitespace

_WORDS_PER_BATCH = 2048


def encode(text: Column, tokenizer_path: str) -> Column:
    """Return the tokenizers library's token ids for a text, as little-endian 32-bit integers.

    `tokenizer_path` points to the tokenizer's JSON file. No special tokens are added. A null,
    empty or blank text produces no ids.
    """
    content = broadcast_tokenizer(SparkSession.active(), tokenizer_path)
    _validate_word_level_config(json.loads(content.value))

    def encode_batch(texts: pa.Array) -> pa.Array:
        data = Ragged.from_arrow(texts)
        return _cache(content.value).encode(data, _word_starts(data)).to_arrow()

    return make_sliced_udf(encode_batch, "binary", BATCH_BYTES)(F.make_valid_utf8(text))


def _validate_word_level_config(config: dict) -> None:
    if not config["model"].get("end_of_word_suffix"):
        raise ValueError("the tokenizer must mark the ends of words")
    if any(re.search(r"[\s.,]", token["content"]) for token in config["added_tokens"]):
        raise ValueError("added tokens must not hold white space, full stops or commas")


def _word_starts(texts: Ragged) -> np.ndarray:
    """Mark word boundaries at text starts, whitespace, and periods or commas after an ASCII letter."""
    data = texts.values
    is_start = is_whitespace(data)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_start[1:] |= is_letter[:-1] & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_start[texts.offsets[:-1][texts.lengths > 0]] = True
    return is_start


@lru_cache(maxsize=2)
def _cache(content: str) -> WordCache:
    """Return the tokenizer's word cache, which each Python worker reuses across tasks."""
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_words(words: pa.Array) -> Ragged:
        ids, lengths = [], []
        for start in range(0, len(words), _WORDS_PER_BATCH):
            batch = (
                words[start : start + _WORDS_PER_BATCH].cast(pa.string()).to_pylist()
            )
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, ID_TYPE))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
            )
        return Ragged.from_lengths(np.concatenate(ids), np.concatenate(lengths))

    return WordCache(encode_words)
