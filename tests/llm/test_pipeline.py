"""Tests for the corpus pipeline with injected duplicates, repeated passages and low-quality text."""

from functools import partial

import pytest

import corpus_pipeline
from kithlex.llm import queries
from kithlex.storage.scratch import materialize
from tests.llm.corpus import (
    documents,
    load_reference_tokenizer,
    replace_random_words,
    read_sample_rows,
)
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    get_sample_data_dir,
    stop_before_commit,
)


@pytest.fixture(scope="module")
def sample():
    return read_sample_rows("documents", "doc_id", "text", "lang", "source", "n_chars")


def test_each_stage_removes_its_injected_defects(spark, sample):
    # Reverse the sample's words to generate new texts in the same language.
    words = [word for row in sample if row[2] == "en" for word in row[1].split()]
    words = list(dict.fromkeys(reversed(words)))
    clean, duplicate, passage, prefix, suffix = (
        " ".join(words[n:1000:5]) for n in range(5)
    )
    injected_rows = [
        *[
            (1000, clean),
            (1001, duplicate),
            (1002, duplicate),
            (1003, replace_random_words(duplicate, 1, 2)),
        ],
        *[(1004, f"{prefix}\n{passage}"), (1005, f"{passage} {suffix}"), (1000, clean)],
        *[
            (1006, None),
            (1007, ""),
            (1008, "123 456"),
            (1009, "кириллица " * 20),
            (None, duplicate),
        ],
        (1010, " ".join(words[1000:]) * 30),
    ]
    docs_df, stage_outputs = documents(spark, sample + injected_rows), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, "unused"))
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        stage_outputs.append(
            collect_sorted_rows(
                docs_df.where("nvl(doc_id >= 1000, true)").select("doc_id", "text")
            )
        )
    assert [row[0] for row in stage_outputs[0]] == [
        None,
        1000,
        *range(1000, 1006),
        1010,
    ]
    assert [row[0] for row in stage_outputs[1]] == [1000, 1001, 1004, 1005, 1010]
    assert stage_outputs[2] == [
        (1000, clean),
        (1001, duplicate),
        (1004, f"{prefix}\n"),
        (1005, f" {suffix}"),
    ]

    tokenizer = load_reference_tokenizer(queries.WORD_TOKENIZER)
    token_counts_df = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, "unused")
        .groupBy("doc_id")
        .sum("length")
    )
    assert_same_rows(
        token_counts_df,
        (
            (row[0], len(tokenizer.encode(row[1])) + 1)
            for row in collect_sorted_rows(docs_df)
        ),
    )


@pytest.mark.parametrize(
    "query",
    [queries.packed_sequences, queries.repeated_passages, queries.document_shards],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, query):
    result_df = query(spark, get_sample_data_dir("sf0.001"))
    expected = result_df.collect()
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(result_df.collect()) == sorted(expected)


@pytest.mark.parametrize("n_rows", [0, 200])
def test_run_keeps_most_documents(spark, sample, tmp_path, n_rows):
    documents(spark, sample[:n_rows]).write.parquet(str(tmp_path / "documents.parquet"))
    n_retained = (
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().count()
    )
    assert 0.8 * n_rows <= n_retained <= 0.97 * n_rows


def test_interrupted_run_resumes_after_last_committed_stage(
    spark, tmp_path, monkeypatch
):
    data_dir = get_sample_data_dir("sf0.001")
    output_dir = str(tmp_path)
    stage_calls = []

    def filter_ids_below(limit, spark, docs_df, sf_dir):
        stage_calls.append(limit)
        return docs_df.where(f"doc_id < {limit}")

    stages = [
        ("fifty", partial(filter_ids_below, 50)),
        ("ten", partial(filter_ids_below, 10)),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:1])
    [first_stage] = corpus_pipeline.write_stages(spark, data_dir, output_dir)
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with stop_before_commit():
        corpus_pipeline.write_stages(spark, data_dir, output_dir)
    reused_stage, second_stage = corpus_pipeline.write_stages(
        spark, data_dir, output_dir
    )

    assert stage_calls == [50, 10, 10] and reused_stage == first_stage
    output_rows = collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/{second_stage['folder']}").select("doc_id")
    )
    assert output_rows == sorted(
        row for row in read_sample_rows("documents", "doc_id") if row[0] < 10
    )
    assert second_stage["n_rows"] == len(output_rows) > 0
    with pytest.raises(ValueError, match="has already run"):
        corpus_pipeline.write_stages(spark, get_sample_data_dir("sf0.01"), output_dir)
