"""Tests for byte-level BPE, using the tokenizers library as the reference."""

import hashlib
import json
import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kithlex.llm import bpe, queries
from kithlex.llm.arrays import Ragged
from kithlex.llm.bpe.columns import Codec
from kithlex.llm.bpe.encoder import WordEncoder
from kithlex.llm.bpe.vocabulary import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load_reference_tokenizer,
    with_ids,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, collect_sorted_rows, get_sample_data_dir

FRAGMENTS = [*" \n\t'stlrevmd1!é\u3000\xa0", "  ", "ll", "the", "<|endoftext|>"]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)


@pytest.fixture(scope="module")
def library():
    return load_reference_tokenizer(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def codec(library):
    return Codec(library.to_str())


def encode_packed_ids(tokenizer, text):
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1))
def test_encode_matches_reference_and_round_trips(library, codec, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [encode_packed_ids(library, text) for text in texts]
    assert codec.decode(ids).to_pylist() == texts


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_000, 50_300)))
def test_decode_matches_reference(library, codec, ids):
    decoded = codec.decode(pa.array([np.array(ids, "<u4").tobytes()]))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_falls_back_to_merge_only_for_incorrect_proposals(library):
    encoder = WordEncoder(Vocabulary.parse(library.to_str()))
    words = sorted({f" {word}" for word in generate_text(1, 3000, 1728).split()})
    data = Ragged.from_arrow(pa.array(words))
    proposals = [
        row[row >= 0].tolist() for row in Ragged(encoder.propose(data), data.offsets)
    ]
    n_mismatches = sum(
        proposal != library.encode(word).ids for proposal, word in zip(proposals, words)
    )
    with mock.patch.object(encoder, "merge", wraps=encoder.merge) as merge_spy:
        encoder.encode(data)
    assert 0 < merge_spy.call_count == n_mismatches < len(words)


def test_unreachable_tokens_are_not_proposed(library):
    config = json.loads(library.to_str())
    merges = [
        ["b", "c"],
        ["a", "b"],
        ["ab", "c"],
        ["a", "a"],
        ["a", "aa"],
        ["abc", "a"],
    ]
    byte_tokens = [
        token for token, token_id in config["model"]["vocab"].items() if token_id < 256
    ]
    tokens = byte_tokens + ["".join(merge) for merge in merges]
    config["model"] |= {
        "merges": merges,
        "vocab": {token: n for n, token in enumerate(tokens)},
    }
    tokenizer_json = json.dumps(config | {"added_tokens": []})
    rng = random.Random(1)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    texts = ["".join(rng.choices("abc", k=rng.randrange(9))) for _ in range(500)]
    expected = [encode_packed_ids(tokenizer, text) for text in texts]
    assert Codec(tokenizer_json).encode(pa.array(texts)).to_pylist() == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.parse(load_reference_tokenizer(queries.WORD_TOKENIZER).to_str())


def test_columns_round_trip(spark, library):
    long_texts = [generate_text(1, 100_000), generate_text(2, 10_000).replace(" ", "")]
    rows = [*with_ids(EDGE_CASE_TEXTS + long_texts), (None, "twice"), (None, "twice")]
    ids = bpe.encode(F.col("text"), queries.BYTE_TOKENIZER)
    columns = (
        "doc_id",
        ids.alias("ids"),
        bpe.decode(ids, queries.BYTE_TOKENIZER).alias("decoded"),
    )
    expected = (
        (doc_id, encode_packed_ids(library, text), text or "") for doc_id, text in rows
    )
    assert_same_rows(documents(spark, rows).select(*columns), expected)
    assert collect_sorted_rows(documents(spark, []).select(*columns)) == []


def test_query_matches_reference(spark, library):
    def build_expected_row(doc_id, text):
        ids = encode_packed_ids(library, text)
        return (
            doc_id,
            len(ids) // 4,
            *(hashlib.sha256(v).hexdigest() for v in (ids, text.encode())),
        )

    rows = read_sample_rows("documents", "doc_id", "text")
    result_df = queries.bpe_round_trip(spark, get_sample_data_dir("sf0.001"))
    assert_same_rows(result_df, (build_expected_row(*row) for row in rows))
