"""Incremental loads produce the same tables regardless of batching, replays or interruptions."""

import os

import pytest

from kithlex.incremental import corpus, friendships, recommendations, word_counts
from kithlex.plans import maintenance
from kithlex.sources.downloads import read_raw_files
from kithlex.storage.store import Store
from tests import plain
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    collect_sorted_rows,
    stop_before_commit,
    read_table_rows,
)

OLD_DOWNLOADS = [
    (1, "x/a.txt", at(1), b"old words\nshared\nthird line"),
    (2, "x/b.txt", at(1), b"shared"),
]
NEW_DOWNLOADS = [(4, "y/a.txt", at(3), b"new shared"), (5, "x/b.txt", at(3), None)]
LATE_DOWNLOADS = [(3, "x/a.txt", at(2), b"overtaken")]


def test_ingested_corpus_matches_latest_files(spark, data_dir):
    expected = plain.corpus_lines(read_table_rows(data_dir, "book_files"))
    assert_same_rows(maintenance.corpus_ingest(spark, data_dir), expected)


def test_merged_counts_match_latest_files(spark, data_dir):
    expected = plain.merged_word_counts(read_table_rows(data_dir, "book_files"))
    assert_same_rows(maintenance.word_count_merge(spark, data_dir), expected)


def _load_with_failure_and_replay(spark, root, apply_batch) -> Store:
    """Load the old batch, fail before committing the new one, then replay the new batch twice.

    The second replay also includes a late-arriving download.
    """
    apply_batch(Store(spark, root), create_df(spark, "book_files", OLD_DOWNLOADS))
    with stop_before_commit():
        apply_batch(Store(spark, root), create_df(spark, "book_files", NEW_DOWNLOADS))
    for batch in (NEW_DOWNLOADS, NEW_DOWNLOADS + LATE_DOWNLOADS):
        apply_batch(Store(spark, root), create_df(spark, "book_files", batch))
    return Store(spark, root)


def test_shorter_file_version_replaces_all_lines(spark, tmp_path):
    store = _load_with_failure_and_replay(spark, str(tmp_path), corpus.ingest)
    assert collect_sorted_rows(store.read(corpus.LINES)) == [
        ("a.txt", 1, "new shared", "UTF-8"),
        ("b.txt", 1, "shared", "UTF-8"),
    ]
    assert collect_sorted_rows(store.read(corpus.FAILED_DOWNLOADS)) == [
        (5, "x/b.txt", at(3))
    ]


def test_replaced_file_counts_are_retracted_exactly_once(spark, tmp_path):
    store = _load_with_failure_and_replay(
        spark, str(tmp_path), word_counts.merge_downloads
    )
    assert collect_sorted_rows(store.read(word_counts.WORD_COUNTS)) == [
        ("new", 1, 1),
        ("shared", 2, 2),
    ]


def test_emptying_raw_file_deletes_its_lines_and_counts(spark, tmp_path):
    raw_dir = tmp_path / "raw files"
    store = Store(spark, str(tmp_path / "store"))
    raw_dir.mkdir()
    (raw_dir / "b+é.txt").write_text("stays")
    for mtime, content in enumerate(["soon gone", ""], 1):
        (raw_dir / "a 100%.txt").write_text(content)
        os.utime(raw_dir / "a 100%.txt", (mtime, mtime))
        corpus.ingest(store, read_raw_files(spark, str(raw_dir)))
        word_counts.merge_downloads(store, read_raw_files(spark, str(raw_dir)))
    assert read_raw_files(spark, str(raw_dir)).count() == 2
    assert collect_sorted_rows(store.read(corpus.LINES)) == [
        ("b+é.txt", 1, "stays", "UTF-8")
    ]
    assert collect_sorted_rows(store.read(word_counts.WORD_COUNTS)) == [("stays", 1, 1)]


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0)])
def test_late_add_event_does_not_restore_removed_friendship(spark, tmp_path, order):
    batches = [
        [(2, 2, 1, "remove", at(5), at(5)), (3, 1, 1, "add", at(5), at(5))],
        [(1, 1, 2, "add", at(4), at(9)), (4, 3, 1, "add", at(6), at(9))],
    ]
    store = Store(spark, str(tmp_path))
    friendships.bootstrap_friendships(
        store, create_df(spark, "friend_links", [(1, 2, at(0)), (2, 3, None)])
    )
    for batch_index in order:
        friendships.merge_events(
            store, create_df(spark, "friend_events", batches[batch_index])
        )
    assert collect_sorted_rows(store.read(friendships.FRIENDSHIPS)) == [
        (1, 3, at(6)),
        (2, 3, None),
    ]
    quarantined = store.read(friendships.QUARANTINED_EVENTS).select(
        "event_id", "reason"
    )
    assert collect_sorted_rows(quarantined) == [(3, "self_link")]


def test_refresh_updates_indirectly_affected_users_and_is_idempotent(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    links = create_df(spark, "friend_links", [(1, 2), (2, 3), (7, 8), (8, 9)])
    events = [(1, 2, 3, "remove", at(1), at(1)), (2, 4, 2, "add", at(1), at(1))]
    recommendations.bootstrap_recommendations(store, links)
    for _ in range(2):
        recommendations.refresh(store, create_df(spark, "friend_events", events))
        recs_by_user = dict(
            collect_sorted_rows(store.read(recommendations.RECOMMENDATIONS))
        )
        assert recs_by_user == {1: "4", 4: "1", 7: "9", 9: "7"}
