"""Test streaming job state across micro-batches and after crash recovery."""

from functools import partial
from pathlib import Path

import pytest

from kithlex.incremental.recommendations import (
    RECOMMENDATIONS,
    bootstrap_recommendations,
)
from kithlex.sources.batches import split_into_batches
from kithlex.sources.tables import load
from kithlex.storage.store import Store
from kithlex.streaming import (
    acceptance,
    friend_counts,
    recommendations,
    runs,
    sessions,
    words,
)
from kithlex.streaming.replay import replay
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    collect_sorted_rows,
    stop_before_commit,
    read_table_rows,
)

DAY = at(0).date()
LINES = [
    ("a.txt", 1, "x y", at(5)),
    ("a.txt", 2, "x", at(3)),
    ("a.txt", 3, "x z", None),
]
EVENTS = [
    (1, 1, 2, "request", at(0), at(0)),
    (2, 2, 1, "add", at(1), at(1)),
    (3, 2, 3, "add", at(2), at(2)),
]

# Maps each job to (input table, three rows that arrive one at a time, output table, expected rows).
JOBS = {
    words.keep_word_counts: (
        "book_lines",
        LINES,
        words.RUNNING_COUNTS,
        [("x", 3, at(3)), ("y", 1, at(5)), ("z", 1, None)],
    ),
    words.keep_daily_top_words: (
        "book_lines",
        [*LINES[:2], ("a.txt", 3, "x", at(9))],
        words.DAILY_TOP_WORDS,
        [(DAY, 1, "x", 3), (DAY, 2, "y", 1)],
    ),
    runs.keep_daily_run_times: (
        "run_timings",
        [(n, "a.txt", "spark", 1, at(0), 2.0 * n) for n in (1, 2, 3)],
        runs.DAILY_RUN_TIMES,
        [(DAY, "spark", 3, 0, 4.0, 6.0)],
    ),
    recommendations.keep_recommendations: (
        "adjacency_lines",
        [(1, "0\t1,3"), (2, "0\t1,4"), (3, "0\t1,2")],
        RECOMMENDATIONS,
        [(1, "2,3,4"), (2, "1"), (3, "1"), (4, "1")],
    ),
    recommendations.answer_lookups: (
        "lookup_requests",
        [(1, 1, at(0)), (2, 9, at(0)), (2, 9, at(0))],
        recommendations.ANSWERS,
        [(1, 1, at(0), "3"), (2, 9, at(0), "")],
    ),
    friend_counts.keep_friend_counts: (
        "friend_events",
        EVENTS,
        friend_counts.FRIEND_COUNTS,
        [(1, 0, 1, True), (2, 0, 2, True), (3, 0, 1, True)],
    ),
    acceptance.keep_request_outcomes: (
        "friend_events",
        EVENTS,
        acceptance.REQUESTS,
        [(1, 1, 2, at(0), at(1))],
    ),
    sessions.keep_sessions: (
        "friend_events",
        EVENTS,
        sessions.SESSIONS,
        [(1, at(0), at(0), 1, 1, 0), (2, at(1), at(2), 2, 0, 0)],
    ),
}


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def replay_rows(store, job, input_table, rows) -> Store:
    replay(
        [create_df(store.spark, input_table, rows)], input_table, store.reopened(), job
    )
    return store.reopened()


def test_batches_contain_each_row_exactly_once(spark, data_dir):
    batches = [
        collect_sorted_rows(batch_df)
        for batch_df in split_into_batches(load(spark, data_dir, "lookup_requests"))
    ]
    assert len(batches) == 3 and all(batches)
    assert_same_rows(sum(batches, []), read_table_rows(data_dir, "lookup_requests"))


@pytest.mark.parametrize("job", JOBS)
def test_exactly_once_with_crash_before_or_after_commit(spark, store, job):
    input_table, (first, second, third), output_table, expected = JOBS[job]
    if job is recommendations.answer_lookups:
        job = partial(job, served=Store(spark, f"{store.root}/served"))
        bootstrap_recommendations(
            job.keywords["served"], create_df(spark, "friend_links", [(1, 2), (2, 3)])
        )
    with stop_before_commit():
        replay_rows(store, job, input_table, [first])
    replay_rows(store, job, input_table, [second])
    # Delete the last checkpoint commit record to simulate a crash just after the store commit.
    for commit_file in Path(store.root, "checkpoint", "commits").glob("*1*"):
        commit_file.unlink()
    assert (
        collect_sorted_rows(
            replay_rows(store, job, input_table, [third]).read(output_table)
        )
        == expected
    )


def test_later_adjacency_line_retracts_recommendation(store):
    job = recommendations.keep_recommendations
    store = replay_rows(store, job, "adjacency_lines", [(1, "1\t2,3,4"), (2, "header")])
    assert dict(collect_sorted_rows(store.read(RECOMMENDATIONS))) == {
        2: "3,4",
        3: "2,4",
        4: "2,3",
    }
    store = replay_rows(store, job, "adjacency_lines", [(3, "2\t3,4")])
    assert dict(collect_sorted_rows(store.read(RECOMMENDATIONS))) == {3: "4", 4: "3"}
    assert collect_sorted_rows(store.read(recommendations.INVALID_LINES)) == [
        ("header", "no_tab")
    ]


def test_out_of_order_event_merges_two_stored_sessions(store):
    first_batch = [
        (1, 7, 8, "request", at(0), at(0)),
        (2, 7, 9, "dismiss", at(50), at(50)),
    ]
    second_batch = [
        first_batch[1],
        (3, 7, 8, None, at(25), at(60)),
        (4, 7, 8, "request", at(1), at(62)),
    ]
    store = replay_rows(store, sessions.keep_sessions, "friend_events", first_batch)
    assert store.read(sessions.SESSIONS).count() == 2
    store = replay_rows(store, sessions.keep_sessions, "friend_events", second_batch)
    assert collect_sorted_rows(store.read(sessions.SESSIONS)) == [
        (7, at(0), at(50), 3, 1, 1)
    ]
    assert collect_sorted_rows(store.read(sessions.LATE_EVENTS)) == [second_batch[2]]


def test_backfill_after_newer_events_is_not_dropped(store):
    newer, older = (
        (n, 7, 8, "request", at(n * 24 * 60), at(n * 24 * 60)) for n in (20, 1)
    )
    for batch in ([newer], [newer], [older, newer]):
        store = replay_rows(store, sessions.keep_sessions, "friend_events", batch)
    expected = [(7, event[4], event[4], 1, 1, 0) for event in (older, newer)]
    assert collect_sorted_rows(store.read(sessions.SESSIONS)) == expected
