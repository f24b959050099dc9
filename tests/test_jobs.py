"""End-to-end tests for file-based jobs. The malformed lines and mixed charsets are synthetic."""

import os
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql import functions as F

from kithlex.jobs import full_run
from kithlex.jobs.friends import QUARANTINE_FOLDER, export_adjacency, recommend_friends
from kithlex.jobs.words import (
    count_words,
    count_words_by_file,
    write_engine_counts,
    write_word_report,
    write_word_tsv,
)
from kithlex.plans.maintenance import full_batch_run
from kithlex.sources.adjacency import InvalidLineError, read_adjacency
from kithlex.sources.raw_files import read_raw_tokens
from kithlex.sources.text import read_mixed_lines, read_numbered_lines
from kithlex.sources.word_counts import read_tsv, write_report, write_tsv
from tests import plain
from tests.support import (
    at,
    configured,
    create_df,
    collect_sorted_rows,
    write_tables,
    read_output_bytes,
)

TEXT = "a b  a\n\nA\tb a,\r\nb\xa0c \n"

FRIENDS = "1\t9,10,-3,100\nuser\tfriends\n9\t10\n\n"

# Prevent AQE from coalescing small sorted output into a single file.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def text_file(tmp_path):
    path = tmp_path / "book.txt"
    path.write_bytes(TEXT.encode())
    return str(path)


@pytest.fixture
def friends_file(tmp_path):
    path = tmp_path / "friends.txt"
    path.write_text(FRIENDS)
    return str(path)


@pytest.fixture
def small_tables(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        book_lines=[
            ("a.txt", 1, "to be  or"),
            ("a.txt", 2, "not to be"),
            ("a.txt", 3, None),
        ],
        book_files=[(1, "x/b.txt", at(0), b"one two\r\none\n")],
        run_timings=[(1, "a.txt", "spark", 1, at(0), 2.0)],
        adjacency_lines=[(1, "1\t2,3,4"), (2, None)],
    )


def test_recommendations_overwrite_output_in_numeric_order(
    spark, friends_file, tmp_path
):
    output = tmp_path / "out"
    output.mkdir()
    (output / "part-99999").write_text("stale\n")
    with configured(spark, NO_COALESCE_CONF):
        recommend_friends(spark, friends_file, str(output))
    assert len(list(output.glob("part-*"))) > 1
    assert (
        read_output_bytes(output)
        == b"-3\t9,10,100\n9\t-3,100\n10\t-3,100\n100\t-3,9,10\n"
    )
    quarantined = spark.read.parquet(str(output / QUARANTINE_FOLDER))
    source = f"file:{friends_file}"
    assert collect_sorted_rows(quarantined) == [
        ("", "blank", source),
        ("user\tfriends", "bad_user_id", source),
    ]


def test_strict_mode_reports_invalid_line_and_writes_nothing(
    spark, friends_file, tmp_path
):
    with pytest.raises(InvalidLineError, match=r"bad_user_id.*user\\tfriends"):
        recommend_friends(spark, friends_file, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()


def test_output_cannot_overwrite_input(spark, friends_file, tmp_path):
    with pytest.raises(ValueError, match="would replace the input"):
        recommend_friends(spark, friends_file, str(tmp_path))
    assert (tmp_path / "friends.txt").read_text() == FRIENDS


def test_exported_adjacency_is_sorted_and_round_trips(spark, tmp_path):
    links = create_df(
        spark, "friend_links", [(10, 9), (9, 10), (10, -1), (5, 5), (None, 7)]
    )
    with configured(spark, NO_COALESCE_CONF):
        export_adjacency(links, str(tmp_path / "out"))
    assert read_output_bytes(tmp_path / "out") == b"-1\t10\n5\t\n7\t\n9\t10\n10\t-1,9\n"
    adjacency_lists = collect_sorted_rows(read_adjacency(spark, str(tmp_path / "out")))
    assert adjacency_lists == [(-1, [10]), (5, []), (7, []), (9, [10]), (10, [-1, 9])]


@pytest.mark.parametrize(
    ("tokenizer", "expected"),
    [
        ("space", {"": 3, "A\tb": 1, "a": 2, "a,": 1, "b": 1, "b\xa0c": 1}),
        ("unicode_ws", {"A": 1, "a": 2, "a,": 1, "b": 3, "c": 1}),
        ("ascii_ws", {"A": 1, "a": 2, "a,": 1, "b": 2, "b\xa0c": 1}),
        ("folded", {"a": 4, "b": 3, "c": 1}),
    ],
)
def test_counts_words_with_each_tokenizer(spark, text_file, tokenizer, expected):
    assert (
        dict(collect_sorted_rows(count_words(spark, text_file, tokenizer))) == expected
    )


def test_charset_is_detected_per_line(spark, tmp_path):
    (tmp_path / "mixed.txt").write_bytes(b"caf\xe9\ncaf\xc3\xa9")
    lines = collect_sorted_rows(
        read_mixed_lines(spark, str(tmp_path)).select("line", "charset")
    )
    assert lines == [("caf\xe9", "ISO-8859-1"), ("caf\xe9", "UTF-8")]


def test_per_file_counts_are_keyed_by_basename(spark, tmp_path):
    (tmp_path / "shelf").mkdir()
    (tmp_path / "shelf" / "a+b é 100%.txt").write_text("x x")
    (tmp_path / "c.txt").write_text("x")
    counts = count_words_by_file(
        spark, [str(tmp_path / "shelf"), str(tmp_path / "c.txt")]
    )
    assert collect_sorted_rows(counts) == [
        ("a+b é 100%.txt", "x", 2),
        ("c.txt", "x", 1),
    ]


def test_word_counts_read_recursively_and_fall_back_to_latin_1(spark, tmp_path):
    (tmp_path / "shelf" / "year=1").mkdir(parents=True)
    (tmp_path / "shelf" / "year=1" / "old.txt").write_bytes(b"caf\xe9 cr\xe8me")
    (tmp_path / "new.txt").write_bytes("café".encode())
    assert collect_sorted_rows(count_words(spark, str(tmp_path))) == [
        ("café", 2),
        ("crème", 1),
    ]
    by_file = collect_sorted_rows(count_words_by_file(spark, [str(tmp_path)]))
    assert by_file == [
        ("new.txt", "café", 1),
        ("old.txt", "café", 1),
        ("old.txt", "crème", 1),
    ]


def test_engine_counts_handle_all_bom_and_file_ending_combinations(spark, tmp_path):
    bodies = [b"", b" a\tb  \xe9\r\n\xc3\xa9", b"\xe9\rc"]
    endings = [b"", b" ", b"\n", b" \n", b"\r", b"\n\n"]
    contents = map(b"".join, product([b"", b"\xef\xbb\xbf"], bodies, endings))
    files = [(f"{number % 30}.txt", content) for number, content in enumerate(contents)]
    for number, (name, content) in enumerate(files):
        (tmp_path / f"in/{number % 7}/deep").mkdir(parents=True, exist_ok=True)
        (tmp_path / f"in/{number % 7}/deep" / name).write_bytes(content)
    counts = write_engine_counts(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert collect_sorted_rows(counts) == sorted(plain.engine_counts(files))


def test_splitting_raw_file_across_tasks_does_not_change_report(spark, tmp_path):
    content = (
        b"\xef\xbb\xbf"
        + b"".join(b"w%d \xe9  x\r\n" % (n % 7) for n in range(400))
        + b"end "
    )
    (tmp_path / "in" / "older").mkdir(parents=True)
    (tmp_path / "in" / "book.txt").write_bytes(content)
    (tmp_path / "in" / "older" / "book.txt").write_bytes(b"replaced")
    os.utime(tmp_path / "in" / "older" / "book.txt", (1, 1))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        partition_ids = read_raw_tokens(spark, str(tmp_path / "in")).select(
            F.spark_partition_id()
        )
        assert partition_ids.distinct().count() > 5
        write_word_report(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    counts = plain.raw_word_counts([(1, "book.txt", at(0), content)])
    assert read_output_bytes(tmp_path / "out").decode() == "".join(
        f"{n:7} {w}\n" for w, n in counts
    )


def test_tsv_is_sorted_and_does_not_overwrite_existing_output(
    spark, text_file, tmp_path
):
    output = tmp_path / "out"
    with configured(spark, NO_COALESCE_CONF):
        write_word_tsv(spark, text_file, str(output))
    with pytest.raises(FileExistsError):
        write_word_tsv(spark, text_file, str(output))
    assert read_output_bytes(output) == "A\t1\na\t2\na,\t1\nb\t2\nb\xa0c\t1\n".encode()


def test_tsv_round_trip_preserves_quotes_and_leading_bom(spark, tmp_path):
    counts = [("", 1), ('"q"', 2), ("a\tb", 3), ("\ufeffword", 4)]
    with configured(spark, NO_COALESCE_CONF):
        write_tsv(
            create_df(spark, "word STRING, n BIGINT", counts), str(tmp_path / "out")
        )
    assert collect_sorted_rows(read_tsv(spark, str(tmp_path / "out"))) == counts


def test_raw_file_report_preserves_carriage_returns_and_bom(spark, text_file, tmp_path):
    (tmp_path / "marked.txt").write_bytes(b"\xef\xbb\xbfa caf\xe9 caf\xc3\xa9")
    write_word_report(spark, str(tmp_path / "*.txt"), str(tmp_path / "out"))
    assert read_output_bytes(tmp_path / "out").decode().split("\n") == [
        "      3 ",
        "      1 A\tb",
        "      2 a",
        "      1 a,\r",
        "      1 b",
        "      1 b\xa0c",
        "      2 café",
        "      1 \ufeffa",
        "",
    ]


def test_report_does_not_truncate_large_counts(spark, tmp_path):
    write_report(
        create_df(spark, "word STRING, n BIGINT", [("a", 123_456_789)]),
        str(tmp_path / "out"),
    )
    assert read_output_bytes(tmp_path / "out") == b"123456789 a\n"


def test_line_numbers_are_consecutive_across_files_and_splits(spark, tmp_path):
    lines = [f"line {number}" for number in range(300)]
    for part in range(3):
        (tmp_path / f"part-{part}").write_text(
            "\n".join(lines[100 * part :][:100]) + "\n"
        )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        assert collect_sorted_rows(read_numbered_lines(spark, str(tmp_path))) == list(
            enumerate(lines, 1)
        )


def test_full_run_resumes_after_second_job(spark, small_tables):
    assert collect_sorted_rows(full_batch_run(spark, small_tables)) == [
        ("engine_comparison", 1, 2),
        ("friend_recommendations", 3, 2),
        ("word_count_report", 2, 1),
        ("word_count_space", 5, 2),
        ("word_count_tsv", 4, 1),
    ]


def test_full_run_skips_completed_jobs_and_retries_partial_writes(
    spark, text_file, tmp_path
):
    inputs = full_run.InputPaths(*[text_file] * 4)
    root = tmp_path / "run"
    full_run.run_all(spark, inputs, str(root), stop_after="word_count_tsv")
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in root.glob("word_count_tsv/**/*")
    }
    (root / "word_count_report" / "attempt-1").mkdir(parents=True)
    (root / "word_count_report" / "attempt-1" / "part-00000").write_text("half written")

    full_run.run_all(spark, inputs, str(root), stop_after="word_count_report")

    assert {
        path: path.stat().st_mtime_ns for path in root.glob("word_count_tsv/**/*")
    } == original_mtimes
    assert full_run.result_path(spark, str(root), "word_count_report").endswith(
        "attempt-2"
    )
    with pytest.raises(ValueError, match="has already run on"):
        full_run.run_all(spark, replace(inputs, texts=str(tmp_path)), str(root))


def test_full_run_validates_all_inputs_first(spark, text_file, tmp_path):
    inputs = full_run.InputPaths(
        text_file, text_file, text_file, str(tmp_path / "absent")
    )
    with pytest.raises(FileNotFoundError, match="absent"):
        full_run.run_all(spark, inputs, str(tmp_path / "run"))
    assert not (tmp_path / "run").exists()
