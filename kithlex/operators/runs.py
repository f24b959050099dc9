"""Summaries of the run log, where each row is one timed word count of a dataset on an engine.

Names are matched exactly. Failed runs and zero or negative times are included unless noted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlex.operators.ranking import compute_medians
from kithlex.operators.skew import HotKeys
from kithlex.operators.words.profiles import compute_line_totals
from kithlex.storage.scratch import materialize

# Engines to compare, as named in the run log.
ENGINES = ("hadoop", "linux", "spark")

# (engine, baseline) pairs whose run times are compared.
COMPARISONS = (("hadoop", "linux"), ("spark", "hadoop"))

# An outlier exceeds this multiple of its group's median, in a group of at least this many runs.
OUTLIER_FACTOR = 3
OUTLIER_MIN_RUNS = 3

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

_GROUP_KEYS = ["dataset", "engine"]

Comparisons = Sequence[tuple[str, str]]


def get_valid_runs(timings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return deduplicated runs with a dataset, an engine and a finite time, adding a `failed` flag.

    Supports streaming input. Apart from `run_id`, other columns are kept only if in `extra_cols`.
    """
    runs = (
        timings.where("dataset IS NOT NULL AND engine IS NOT NULL")
        .where("abs(elapsed_s) < double('Infinity')")
        .selectExpr(
            "run_id",
            *_GROUP_KEYS,
            "elapsed_s",
            "coalesce(error_text, '') != '' AS failed",
            *extra_cols,
        )
    )
    # Deduplicating by ID keeps only IDs in streaming state; `distinct` avoids a sort in batch.
    return runs.dropDuplicates(["run_id"]) if runs.isStreaming else runs.distinct()


def compute_mean_times(timings: DataFrame) -> DataFrame:
    """Compute `n_runs` and `mean_s` for each `dataset` and `engine`."""
    return (
        get_valid_runs(timings)
        .groupBy(_GROUP_KEYS)
        .agg(F.expr("count(*) AS n_runs"), F.expr("avg(elapsed_s) AS mean_s"))
    )


def compare_engines(
    timings: DataFrame,
    engines: Sequence[str] = ENGINES,
    comparisons: Comparisons = COMPARISONS,
) -> DataFrame:
    """Compute mean times `<engine>_s` and ratios `<engine>_over_<baseline>` for each `dataset`.

    A ratio is null if either mean is missing or the baseline mean is zero.
    """
    engine = F.col("engine")
    means = (
        get_valid_runs(timings.where(engine.isin(*engines)))
        .groupBy("dataset")
        .agg(
            *(
                F.avg(F.when(engine == e, F.col("elapsed_s"))).alias(f"{e}_s")
                for e in engines
            )
        )
    )
    return means.withColumns(
        {
            f"{e}_over_{base}": F.try_divide(f"`{e}_s`", f"`{base}_s`")
            for e, base in comparisons
        }
    )


def summarize_speedups(
    timings: DataFrame, comparisons: Comparisons = COMPARISONS
) -> DataFrame:
    """Summarize each `engine` and `baseline` pair over datasets where both means are positive.

    `n_slower` counts how many of the `n_datasets` have a ratio above 1. `overall_ratio` is the
    ratio of the summed means; the other columns are the geometric mean, minimum and maximum of
    the per-dataset ratios.
    """
    engines = sorted({name for pair in comparisons for name in pair})
    comparison_structs = (
        F.struct(
            F.lit(engine).alias("engine"),
            F.lit(baseline).alias("baseline"),
            F.col(f"`{engine}_s`").alias("engine_s"),
            F.col(f"`{baseline}_s`").alias("baseline_s"),
        )
        for engine, baseline in comparisons
    )
    all_pairs = timings.sparkSession.range(1, numPartitions=1).select(
        F.stack(
            F.lit(len(comparisons)),
            *(F.lit(name) for pair in comparisons for name in pair),
        )
    )
    return (
        compare_engines(timings, engines, ())
        .select(F.inline(F.array(*comparison_structs)))
        .where("engine_s > 0 AND baseline_s > 0")
        .unionByName(all_pairs.toDF("engine", "baseline"), allowMissingColumns=True)
        .selectExpr("*", "engine_s / baseline_s AS ratio")
        .groupBy("engine", "baseline")
        .agg(
            F.expr("count(ratio) AS n_datasets"),
            F.expr("count_if(ratio > 1) AS n_slower"),
            F.expr("sum(engine_s) / sum(baseline_s) AS overall_ratio"),
            F.expr("exp(avg(ln(ratio))) AS geo_mean_ratio"),
            F.expr("min(ratio) AS min_ratio"),
            F.expr("max(ratio) AS max_ratio"),
        )
    )


def compute_failure_impact(timings: DataFrame) -> DataFrame:
    """Compute `n_runs`, `n_failed`, `mean_all_s` and `mean_ok_s` per `dataset` and `engine`."""
    return (
        get_valid_runs(timings)
        .groupBy(_GROUP_KEYS)
        .agg(
            F.expr("count(*) AS n_runs"),
            F.expr("count_if(failed) AS n_failed"),
            F.expr("avg(elapsed_s) AS mean_all_s"),
            F.expr("avg(elapsed_s) FILTER (WHERE NOT failed) AS mean_ok_s"),
        )
    )


def _compute_median_times(runs: DataFrame) -> DataFrame:
    return compute_medians(
        runs, _GROUP_KEYS, "elapsed_s", row_id="run_id", name="median_s"
    )


def compute_time_spread(timings: DataFrame) -> DataFrame:
    """Compute the minimum, median, maximum and dispersion of run times per `dataset` and `engine`.

    `stddev_s` is the sample standard deviation. `relative_spread` is the coefficient of
    variation, and is null unless the mean is positive.
    """
    runs = materialize(get_valid_runs(timings))
    stats = runs.groupBy(_GROUP_KEYS).agg(
        F.expr("min(elapsed_s) AS min_s"),
        F.expr("max(elapsed_s) AS max_s"),
        F.expr("avg(elapsed_s) AS mean_s"),
        F.expr("stddev_samp(elapsed_s) AS stddev_s"),
    )
    return stats.join(_compute_median_times(runs), _GROUP_KEYS).selectExpr(
        *_GROUP_KEYS,
        "n_rows AS n_runs",
        "min_s",
        "median_s",
        "max_s",
        "stddev_s",
        "if(mean_s > 0, stddev_s / mean_s, NULL) AS relative_spread",
    )


def find_outlier_runs(timings: DataFrame) -> DataFrame:
    """Find runs that took far longer than the positive `median_s` of their dataset and engine."""
    runs = materialize(get_valid_runs(timings))
    medians = materialize(_compute_median_times(runs))
    hot_keys = HotKeys.find(medians, _GROUP_KEYS, load="n_rows")
    return (
        hot_keys.join(
            runs,
            medians.where(f"n_rows >= {OUTLIER_MIN_RUNS} AND median_s > 0"),
            _GROUP_KEYS,
        )
        .where(f"elapsed_s > {OUTLIER_FACTOR} * median_s")
        .select("run_id", *_GROUP_KEYS, "elapsed_s", "median_s")
    )


def estimate_time_quantiles(timings: DataFrame) -> DataFrame:
    """Compute `n_runs` and approximate `p50_s`, `p90_s` and `p99_s` for each `engine`."""
    quantiles = F.percentile_approx("elapsed_s", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        get_valid_runs(timings)
        .groupBy("engine")
        .agg(F.count("*").alias("n_runs"), quantiles.alias("at"))
        .selectExpr(
            "engine", "n_runs", "at[0] AS p50_s", "at[1] AS p90_s", "at[2] AS p99_s"
        )
    )


def get_successful_runs_with_sizes(
    timings: DataFrame, lines: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return valid, successful runs of known engines joined to `compute_line_totals` by dataset."""
    known_timings = timings.where(F.col("engine").isin(*ENGINES))
    runs = get_valid_runs(known_timings, *extra_cols).where("NOT failed")
    return HotKeys.find(known_timings, ["dataset"]).join(
        runs, compute_line_totals(lines), ["dataset"]
    )


def compute_break_even(
    timings: DataFrame, lines: DataFrame, baseline: str = "hadoop"
) -> DataFrame:
    """Fit run time against dataset size by least squares over each engine's successful runs.

    `startup_s` is the intercept and `s_per_mb` is the slope. `break_even_mb` is the positive
    size, if any, at which the fitted line intersects the baseline's.
    """
    sizes_differ = "min(mb) < max(mb)"
    fits = materialize(
        get_successful_runs_with_sizes(timings, lines)
        .where("n_lines > 0")
        .selectExpr("engine", "elapsed_s", "n_bytes / 1e6 AS mb")
        .groupBy("engine")
        .agg(
            F.expr("count(*) AS n_runs"),
            F.expr(
                f"if({sizes_differ}, regr_intercept(elapsed_s, mb), NULL) AS startup_s"
            ),
            F.expr(f"if({sizes_differ}, regr_slope(elapsed_s, mb), NULL) AS s_per_mb"),
        )
    )
    baseline_fit = fits.where(F.col("engine") == baseline)
    intersection_mb = F.try_divide(
        F.col("startup_s") - baseline_fit.select("startup_s").scalar(),
        baseline_fit.select("s_per_mb").scalar() - F.col("s_per_mb"),
    )
    return fits.withColumn(
        "break_even_mb", F.when(intersection_mb > 0, intersection_mb)
    )
