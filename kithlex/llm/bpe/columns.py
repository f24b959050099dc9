"""Column expressions that encode text and decode token ids without a shuffle."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from kithlex.llm.arrays import Ragged
from kithlex.llm.bpe.encoder import WordEncoder
from kithlex.llm.bpe.splitting import word_starts
from kithlex.llm.bpe.vocabulary import Vocabulary
from kithlex.llm.tasks import make_sliced_udf
from kithlex.llm.word_cache import BATCH_BYTES, ID_TYPE, WordCache, broadcast_tokenizer


def encode(text: Column, tokenizer_path: str) -> Column:
    """Encode text as token ids, packed as little-endian 32-bit integers.

    The ids match those of the tokenizers library for the JSON file at `tokenizer_path`. No tokens
    are added and there is no padding or truncation, regardless of length. Special tokens in the
    text map to their own ids. Null or empty text yields no ids. Rows are encoded independently, so
    duplicate rows get identical ids.
    """
    return _apply_codec(Codec.encode, F.make_valid_utf8(text), tokenizer_path, "binary")


def decode(ids: Column, tokenizer_path: str) -> Column:
    """Decode the packed ids returned by `encode` to text, including special tokens.

    Null yields an empty string, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    return _apply_codec(Codec.decode, ids, tokenizer_path, "string")


def round_trip(text: Column, tokenizer_path: str) -> Column:
    """Return a struct of the token `ids` and their `decoded` text, using a single UDF call."""
    return_type = "struct<ids: binary, decoded: string>"
    return _apply_codec(
        Codec.round_trip, F.make_valid_utf8(text), tokenizer_path, return_type
    )


def _apply_codec(
    method, column: Column, tokenizer_path: str, return_type: str
) -> Column:
    content = broadcast_tokenizer(SparkSession.active(), tokenizer_path)
    return make_sliced_udf(
        lambda values: method(_get_codec(content.value), values),
        return_type,
        BATCH_BYTES,
    )(column)


class Codec:
    """Encodes and decodes Arrow arrays using the contents of a tokenizer file."""

    def __init__(self, content: str):
        vocabulary = Vocabulary.parse(content)
        self._special_ids = vocabulary.special_ids
        self._tokens = pa.array([*vocabulary.tokens, b""], pa.binary())
        self._encoder = WordEncoder(vocabulary)
        self._cache = WordCache(self._encode_words)

    def _encode_words(self, words: pa.Array) -> Ragged:
        ids = self._encoder.encode(Ragged.from_arrow(words)).to_arrow()
        special_indices = pc.index_in(
            words, pa.array(list(self._special_ids), pa.binary())
        )
        packed_special_ids = [
            np.array(value, ID_TYPE).tobytes() for value in self._special_ids.values()
        ]
        ids = pc.coalesce(
            pa.array(packed_special_ids, pa.binary()).take(special_indices), ids
        )
        return Ragged.from_arrow(ids, ID_TYPE)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        data = Ragged.from_arrow(texts)
        return self._cache.encode(
            data, word_starts(data, list(self._special_ids))
        ).to_arrow()

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to text."""
        ids = Ragged.from_arrow(packed_ids, ID_TYPE)
        tokens = Ragged.from_arrow(
            self._tokens.take(np.minimum(ids.values, len(self._tokens) - 1))
        )
        texts = Ragged(tokens.values, tokens.offsets[ids.offsets])
        return pa.array([str(text, "utf-8", "replace") for text in texts], pa.string())

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Encode and decode each text, returning both the ids and the decoded text."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])


@lru_cache(maxsize=2)
def _get_codec(content: str) -> Codec:
    """Return a codec, cached per Python worker for reuse across tasks."""
    return Codec(content)
