"""Test tokenization, text decoding and approximate word statistics."""

import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kithlex.functions.tokens import Tokenizer, split_lines, split_words
from kithlex.operators.words.context import inverted_index
from kithlex.operators.words.sketches import estimate_frequent_words
from kithlex.plans import words
from kithlex.sources.downloads import decode_files
from tests import plain
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    read_table_rows,
)

few_large_examples = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)

TEXTS = st.text(
    "ab \t\n\r\x0b\x0c\x1c\x85\xa0\u2003\u200b\u2028\ufeff\U0001f600", max_size=12
)

# UTF-8 boundary bytes, used to generate malformed input.
BYTES = st.lists(
    st.sampled_from(b"a\x80\x8f\x90\x9f\xa0\xbf\xc1\xc2\xe0\xed\xf0\xf4"), max_size=4
)


@few_large_examples
@given(st.lists(TEXTS, min_size=40, max_size=60))
def test_tokenization_matches_python(spark, texts):
    tokenizers = [Tokenizer.SPACE, Tokenizer.ASCII_WS, Tokenizer.UNICODE_WS]
    tokens_df = create_df(spark, "text STRING", [(text,) for text in texts]).select(
        "text",
        split_lines("text"),
        *(split_words("text", tokenizer) for tokenizer in tokenizers),
    )
    for text, lines, space_tokens, ascii_tokens, unicode_tokens in tokens_df.collect():
        assert lines == [line.decode() for line in text.encode().splitlines()]
        assert space_tokens == text.split(" ")
        assert ascii_tokens == [word for word in re.split("[ \t\n\r\f]", text) if word]
        assert unicode_tokens == text.split()


@few_large_examples
@given(st.lists(BYTES.map(bytes), min_size=60, max_size=80))
def test_decoding_matches_python(spark, values):
    downloads_df = create_df(
        spark, "download_id BIGINT, file_bytes BINARY", enumerate(values)
    )
    expected = [
        (download_id, *plain.decode(value)) for download_id, value in enumerate(values)
    ]
    assert collect_sorted_rows(decode_files(downloads_df)) == expected


def test_unicode_tokenizer_splits_exactly_on_whitespace(spark):
    text = "x".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    tokens_df = create_df(spark, "text STRING", [(text,)]).select(
        split_words("text", Tokenizer.UNICODE_WS)
    )
    assert tokens_df.first()[0] == text.split()


def test_case_folding_applies_unicode_rules_per_word(spark):
    lines_df = create_df(spark, "text STRING", [("ΟΔΟΣ'ΟΔΟΣ İ Straße_1 x²",)])
    tokens = lines_df.select(split_words("text", Tokenizer.FOLDED)).first()[0]
    assert tokens == ["οδος", "οδος", "İ".lower(), "straße", "1", "x"]


def test_very_long_word_is_not_split(spark):
    word = "a\U0001d400" * 100_000
    lengths = (F.length(split_words("text", tokenizer)[0]) for tokenizer in Tokenizer)
    assert set(create_df(spark, "text STRING", [(word,)]).select(*lengths).first()) == {
        len(word)
    }


def test_decoded_files_round_trip_to_original_bytes(spark, data_dir):
    decoded = collect_sorted_rows(words.text_decode_fallback(spark, data_dir))
    reencoded = {
        download_id: charset and text.encode(charset)
        for download_id, text, charset in decoded
    }
    assert reencoded == {
        row[0]: row[3] for row in read_table_rows(data_dir, "book_files")
    }


def test_latest_downloads_are_split_into_lines(spark, data_dir):
    expected = plain.corpus_lines(read_table_rows(data_dir, "book_files"))
    assert_same_rows(words.corpus_lines(spark, data_dir), [row[:3] for row in expected])


def test_raw_word_counts_and_report_are_sorted_in_byte_order(spark, data_dir):
    counts = plain.raw_word_counts(read_table_rows(data_dir, "book_files"))
    assert [
        tuple(row) for row in words.word_count_sorted(spark, data_dir).collect()
    ] == counts
    report = [
        (line_number, f"{n:7d} {word}")
        for line_number, (word, n) in enumerate(counts, 1)
    ]
    assert collect_sorted_rows(words.word_count_report(spark, data_dir)) == report


def test_inverted_index_fills_blocks_across_slices(spark, tiny_limits):
    rows = [("big", 7 * n, "a a") for n in range(25)] + [
        ("small", n, "a") for n in range(11)
    ]
    line_numbers = {
        "big": [str(7 * n) for n in range(25)],
        "small": [str(n) for n in range(11)],
    }
    expected = [
        (
            "a",
            dataset,
            start // 10 + 1,
            len(postings[start:][:10]),
            ",".join(postings[start:][:10]),
        )
        for dataset, postings in line_numbers.items()
        for start in range(0, len(postings), 10)
    ]
    assert_same_rows(
        inverted_index(create_df(spark, "book_lines", rows), block_size=10), expected
    )


def _assert_frequent_words(
    result_df, counts: Counter, min_support: float, error: float
):
    total = counts.total()
    reported = {
        word: (estimate, n_total)
        for word, estimate, n_total in collect_sorted_rows(result_df)
    }
    assert {
        word for word, n in counts.items() if n >= min_support * total
    } <= reported.keys()
    for word, (estimate, n_total) in reported.items():
        assert n_total == total
        assert counts[word] >= (min_support - 2 * error) * total
        assert abs(estimate - counts[word]) <= error * total


def test_corpus_frequent_words_are_within_error_bound(spark, data_dir):
    lines = [row[2] for row in read_table_rows(data_dir, "book_lines")]
    counts = Counter(word for line in lines for word in plain.ascii_words(line))
    _assert_frequent_words(
        words.approx_frequent_words(spark, data_dir), counts, 1e-3, 1e-4
    )


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    lines = [
        f"rare{n} common{n % 5} middling{n % 9} scarce{n % 30}" for n in range(20_000)
    ]
    counts = Counter(word for line in lines for word in line.split())
    lines_df = create_df(spark, "line STRING", [(line,) for line in lines]).repartition(
        5
    )
    _assert_frequent_words(
        estimate_frequent_words(lines_df, share=0.025, error=0.005),
        counts,
        0.025,
        0.005,
    )


def test_blank_corpus_has_no_frequent_words(spark):
    assert (
        collect_sorted_rows(
            estimate_frequent_words(create_df(spark, "line STRING", [(None,), (" ",)]))
        )
        == []
    )


def test_vocabulary_growth_is_within_five_percent(spark, data_dir):
    words_by_day = defaultdict(list)
    for _, _, line, loaded_at in read_table_rows(data_dir, "book_lines"):
        if loaded_at and plain.ascii_words(line):
            words_by_day[loaded_at.date()] += plain.ascii_words(line)
    rows = collect_sorted_rows(words.approx_vocabulary_growth(spark, data_dir))
    assert [row[0] for row in rows] == sorted(words_by_day)
    vocabulary = set()
    for day, n_words, daily_distinct, cumulative_distinct in rows:
        vocabulary.update(words_by_day[day])
        assert n_words == len(words_by_day[day])
        assert daily_distinct == pytest.approx(
            len(set(words_by_day[day])), rel=0.05, abs=2
        )
        assert cumulative_distinct == pytest.approx(len(vocabulary), rel=0.05, abs=2)
