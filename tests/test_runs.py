"""Test run-log summaries against hand-computed results, and check approximate quantiles."""

import math
from collections import defaultdict

from kithlex.operators.runs import compute_break_even, compare_engines
from kithlex.plans.runs import approx_run_time_quantiles
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    collect_sorted_rows,
    read_table_rows,
)


def run_log(spark, timings):
    runs = [
        (*group, seconds)
        for group, durations in timings.items()
        for seconds in durations
    ]
    rows = [
        (n, dataset, engine, 1, at(n), seconds)
        for n, (dataset, engine, seconds) in enumerate(runs)
    ]
    return create_df(spark, "run_timings", rows + rows[:2])


def test_ratios_are_null_for_zero_divisor_or_missing_timing(spark):
    timings = {
        ("one", "hadoop"): [6.0, 6.5, 7.0],
        ("one", "linux"): [0.25, 0.5, 0.75],
        ("one", "spark"): [15.0, 19.5, 24.0],
        ("two", "hadoop"): [1.0, 2.0, 3.0],
        ("two", "linux"): [0.0, 0.0, 0.0],
        ("three", "Spark"): [1.0],
    }
    assert collect_sorted_rows(compare_engines(run_log(spark, timings))) == [
        ("one", 6.5, 0.5, 19.5, 13.0, 3.0),
        ("two", 2.0, 0.0, None, None, None),
    ]


def test_break_even_requires_two_dataset_sizes_and_intersecting_fits(spark):
    lines_df = create_df(
        spark, "book_lines", [("small", 1, "é" * 250_000), ("large", 1, "x" * 10**6)]
    )
    timings = {
        ("small", "hadoop"): [4.0],
        ("large", "hadoop"): [6.0],
        ("small", "spark"): [11.0],
        ("large", "spark"): [12.0],
        ("small", "linux"): [1.0, 2.0],
    }
    assert_same_rows(
        compute_break_even(run_log(spark, timings), lines_df),
        [
            ("hadoop", 2, 2.0, 4.0, None),
            ("linux", 2, None, None, None),
            ("spark", 2, 10.0, 2.0, 4.0),
        ],
    )


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    timings = defaultdict(dict)
    for run_id, dataset, engine, _, _, seconds, _ in read_table_rows(
        data_dir, "run_timings"
    ):
        if None not in (dataset, engine, seconds) and math.isfinite(seconds):
            timings[engine][run_id] = seconds
    rows = collect_sorted_rows(approx_run_time_quantiles(spark, data_dir))
    assert {engine: n for engine, n, *_ in rows} == {
        e: len(runs) for e, runs in timings.items()
    }
    for engine, n, *estimates in rows:
        for quantile, value in zip((0.5, 0.9, 0.99), estimates):
            assert value in timings[engine].values()
            assert (
                sum(t <= value for t in timings[engine].values())
                >= (quantile - 0.002) * n - 1
            )
            assert (
                sum(t < value for t in timings[engine].values())
                <= (quantile + 0.002) * n + 1
            )
