"""Tests for the CLI. All input files, including the malformed ones, are synthetic."""

import json

import pytest

from kithlex import cli
from tests.support import at, create_df, collect_sorted_rows, write_tables


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Return a helper that runs a command, asserts success and parses the printed JSON rows."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(*args):
        assert cli.main([str(arg) for arg in args]) == 0
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


@pytest.mark.parametrize("paths", [[], ["one", "two"]])
def test_word_count_requires_exactly_one_path(capsys, paths):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["word-count", *paths])
    assert exc_info.value.code == 2
    assert "usage:" in capsys.readouterr().err


def test_rows_are_printed_as_json(run, tmp_path):
    (tmp_path / "book.txt").write_text("Word, word")
    assert run("word-count", tmp_path, "--tokenizer", "folded") == [
        {"word": "word", "n": 2}
    ]


def test_query_writes_parquet_output(run, spark, tmp_path):
    write_tables(tmp_path, run_timings=[(1, "a.txt", "spark", 1, at(0), 2.0)])
    run("query", "run_time_means", tmp_path, "--output", tmp_path / "means")
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "means"))) == [
        ("a.txt", "spark", 1, 2.0)
    ]


@pytest.mark.usefixtures("run")
def test_invalid_input_prints_error_and_returns_nonzero_exit_code(tmp_path, capsys):
    (tmp_path / "friends.txt").write_text("header\n")
    for name, message in (
        ("friends.txt", "invalid adjacency line"),
        ("absent", "does not exist"),
    ):
        assert (
            cli.main(
                ["recommend", str(tmp_path / name), str(tmp_path / "out"), "--strict"]
            )
            == 1
        )
        assert message in capsys.readouterr().err


def test_raw_files_are_ingested_into_a_table(run, tmp_path):
    (tmp_path / "book.txt").write_bytes(b"caf\xe9\r\n")
    run("ingest", tmp_path / "book.txt", tmp_path / "store")
    assert run("table", tmp_path / "store", "corpus_lines") == [
        {
            "dataset": "book.txt",
            "line_no": 1,
            "line": "caf\xe9",
            "charset": "ISO-8859-1",
        }
    ]


def test_stream_processes_available_input_files(run, spark, tmp_path):
    input_dir = tmp_path / "inbox"
    store_dir = tmp_path / "store"
    create_df(spark, "book_lines", [("a.txt", 1, "x x")]).write.parquet(str(input_dir))
    run("stream", "word-counts", input_dir, store_dir)
    assert run("table", store_dir, "running_counts") == [
        {"word": "x", "n": 2, "first_seen_ts": None}
    ]
