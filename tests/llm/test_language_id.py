"""Tests for language identification on held-out documents and against exact n-gram sets."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kithlex.llm import language_id, queries
from kithlex.llm.language_id import LanguageFilter
from tests.llm.corpus import documents, with_ids, read_sample_rows
from tests.support import collect_sorted_rows, get_sample_data_dir

# Synthetic languages with disjoint alphabets, enough to require a multi-byte bitmask.
ALPHABETS = dict(enumerate("abc def ghi jkl mno pqr stu vwx αβγ где 日本語".split()))


def generate_language_text(language, seed, n_words=60):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ALPHABETS[language], k=4)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_language_text(n, seed), f"l{n:02}")
        for n in ALPHABETS
        for seed in range(20)
    ]
    rows += [(None, None, "silent"), (1, "", "silent"), (2, "zzzz zzzz", None), rows[0]]
    return language_id.fit(documents(spark, rows))


def predict_languages(spark, model, texts):
    prediction = language_id.identify_language(F.col("text"), model)
    predictions_df = documents(spark, with_ids(texts)).select(
        "doc_id", prediction["lang"], prediction["score"]
    )
    return [row[1:] for row in collect_sorted_rows(predictions_df)]


def test_identifies_unseen_text_in_every_language(spark, model):
    assert model.languages == [f"l{n:02}" for n in ALPHABETS]
    predictions = predict_languages(
        spark, model, [generate_language_text(n, 99).upper() for n in ALPHABETS]
    )
    assert [language for language, _ in predictions] == model.languages
    assert all(0.9 < score <= 1 for _, score in predictions)


def test_long_text_is_scored_without_truncation(spark, model):
    [prediction] = predict_languages(
        spark,
        model,
        [
            f"{generate_language_text(0, 1, 100_000)} {generate_language_text(1, 1, 200_000)}"
        ],
    )
    assert prediction == ("l01", pytest.approx(2 / 3, abs=0.03))


@pytest.mark.parametrize("stretch_bytes", [1, 7, 100])
def test_ngrams_are_counted_once_across_buffer_boundaries(
    model, monkeypatch, stretch_bytes
):
    texts = pa.array(
        [
            "",
            "a",
            *(
                f"{generate_language_text(n, 5, 4)} {generate_language_text(1, n, n)}"
                for n in ALPHABETS
            ),
            "",
        ]
    )
    expected = model.shares(texts)
    monkeypatch.setattr(language_id, "_STRETCH_BYTES", stretch_bytes)
    assert (model.shares(texts) == expected).all()


def test_long_text_is_scored_in_bounded_memory(model):
    texts = pa.array([generate_language_text(0, 1, 1000) * 4000])
    tracemalloc.start()
    model.shares(texts)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 5 * texts.nbytes


def test_filter_write_read_round_trip(spark, model, tmp_path):
    for index, original in enumerate([model, LanguageFilter.from_bitmaps({})]):
        original.write(spark, f"{tmp_path}/{index}")
        loaded = LanguageFilter.read(spark, f"{tmp_path}/{index}")
        assert loaded.languages == original.languages
        assert np.array_equal(loaded.masks, original.masks)


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        predict_languages(spark, model, [None, "", " \n", "12 + 3!", "🙂"])
        == [("und", 0.0)] * 5
    )


def test_ties_resolve_to_first_language(spark, model):
    assert predict_languages(spark, model, ["zzzz"]) == [("l00", 0.0)]


def test_scores_are_corrected_for_false_positive_rate():
    noise = np.random.default_rng(1).random(1 << language_id.SLOT_BITS)
    bitmaps = {
        name: np.packbits(noise < fill_ratio).tobytes()
        for name, fill_ratio in [("a", 0.1), ("b", 0.7)]
    }
    text = "".join(
        random.Random(1).choices("abcdefghijklmnopqrstuvwxyz0123456789", k=20_000)
    )
    dense_filter = LanguageFilter.from_bitmaps(bitmaps)
    assert dense_filter.false_positive_rates == pytest.approx([0.01, 0.49], abs=0.002)
    assert dense_filter.shares(pa.array([text]))[0] == pytest.approx([0, 0], abs=0.03)


def test_filter_keeps_rows_unchanged_regardless_of_label(spark, model):
    valid_rows = [
        (1, generate_language_text(0, 50), "wrong"),
        (None, generate_language_text(8, 50), None),
        *[(2, generate_language_text(3, 50))] * 2,
    ]
    docs_df = documents(
        spark,
        [*valid_rows, (3, None, "l00"), (4, "1234", "l00"), (5, "zyzy yzzy", "l00")],
    )
    assert collect_sorted_rows(
        language_id.filter_by_language_score(docs_df, model)
    ) == collect_sorted_rows(documents(spark, valid_rows))


def test_filter_drops_unknown_languages_in_the_same_script(spark):
    # Synthetic sentences in Finnish, Indonesian and Polish.
    unknown_language_texts = [
        "Tänään on kaunis päivä ja menemme yhdessä metsään poimimaan marjoja sekä sieniä.",
        "Hari ini cuaca sangat cerah dan kami pergi bersama ke pasar untuk membeli sayuran.",
        "Dzisiaj jest piękna pogoda, więc idziemy razem do lasu zbierać grzyby i jagody.",
    ]
    known_language_rows = read_sample_rows(
        "documents", "doc_id", "text", "lang"
    ) + with_ids(["a", "of", "The"], 1000)
    docs_df = documents(
        spark, known_language_rows + with_ids(unknown_language_texts, 2000)
    )
    filtered_df = language_id.filter_by_language_score(
        docs_df, language_id.fit(docs_df)
    ).select("doc_id")
    assert collect_sorted_rows(filtered_df) == sorted(
        row[:1] for row in known_language_rows
    )


def test_empty_tables(spark, model):
    untrained = language_id.fit(documents(spark, []))
    assert predict_languages(spark, untrained, ["words"]) == [("und", 0.0)]
    assert predict_languages(spark, model, []) == []
    filtered_df = language_id.filter_by_language_score(
        documents(spark, with_ids(["words", "12", None])), untrained
    )
    assert [row[0] for row in collect_sorted_rows(filtered_df)] == [0]


def test_query_is_accurate_on_held_out_documents(spark):
    labels = dict(read_sample_rows("documents", "doc_id", "lang", scale="sf0.01"))
    predictions = collect_sorted_rows(
        queries.document_languages(spark, get_sample_data_dir("sf0.01"))
    )
    is_correct = [
        language == labels[doc_id]
        for doc_id, held_out, language, _ in predictions
        if held_out
    ]
    assert (
        len(predictions) == len(labels)
        and 0.2 < len(is_correct) / len(predictions) < 0.3
    )
    assert np.mean(is_correct) > 0.97
