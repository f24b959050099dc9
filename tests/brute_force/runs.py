"""Reference implementations of queries on the run log."""

import math
from collections import defaultdict
from statistics import fmean, geometric_mean, median, stdev

from tests.support import read_table_rows


def _group_runs(data_dir):
    """Return the IDs, elapsed times and errors of distinct valid runs, by dataset and engine."""
    groups = defaultdict(list)
    for run_id, dataset, engine, _, _, elapsed, error in read_table_rows(
        data_dir, "run_timings"
    ):
        if None not in (dataset, engine, elapsed) and math.isfinite(elapsed):
            groups[dataset, engine].append((run_id, elapsed, error))
    return {key: tuple(zip(*set(runs))) for key, runs in groups.items()}


def engine_speedup_summary(data_dir):
    means = defaultdict(dict)
    for (dataset, engine), (_, times, _) in _group_runs(data_dir).items():
        if fmean(times) > 0:
            means[engine][dataset] = fmean(times)
    for engine, baseline in (("hadoop", "linux"), ("spark", "hadoop")):
        common = means[engine].keys() & means[baseline].keys()
        engine_means, base_means = (
            [means[name][d] for d in common] for name in (engine, baseline)
        )
        ratios = [mean / base_mean for mean, base_mean in zip(engine_means, base_means)]
        summary = [None] * 4
        if ratios:
            summary = (
                sum(engine_means) / sum(base_means),
                geometric_mean(ratios),
                min(ratios),
                max(ratios),
            )
        yield engine, baseline, len(common), sum(
            ratio > 1 for ratio in ratios
        ), *summary


def run_time_spread(data_dir):
    for key, (_, times, _) in _group_runs(data_dir).items():
        stddev = stdev(times) if len(times) > 1 else None
        relative_stddev = (
            stddev / fmean(times) if stddev is not None and fmean(times) > 0 else None
        )
        yield *key, len(times), min(times), median(times), max(
            times
        ), stddev, relative_stddev


def run_failure_impact(data_dir):
    for key, (_, times, errors) in _group_runs(data_dir).items():
        ok_times = [elapsed for elapsed, error in zip(times, errors) if not error]
        yield *key, len(times), len(times) - len(ok_times), fmean(times), (
            fmean(ok_times) if ok_times else None
        )


def run_outliers(data_dir):
    for key, (run_ids, times, _) in _group_runs(data_dir).items():
        median_time = median(times)
        for run_id, elapsed in zip(run_ids, times):
            if len(times) >= 3 and elapsed > 3 * median_time > 0:
                yield run_id, *key, elapsed, median_time
