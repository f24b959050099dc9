"""Queries on the log of word count benchmark runs."""

from pyspark.sql import DataFrame, SparkSession

from kithlex.operators import runs
from kithlex.sources.tables import load


def _load_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "run_timings")


def run_time_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the run count and mean run time for each dataset and engine."""
    return runs.compute_mean_times(_load_timings(spark, data_dir))


def engine_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each dataset's mean run times by engine, with hadoop/linux and spark/hadoop ratios."""
    return runs.compare_engines(_load_timings(spark, data_dir))


def engine_speedup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize run time ratios and count datasets where an engine is slower than its baseline."""
    return runs.summarize_speedups(_load_timings(spark, data_dir))


def engine_break_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each engine's startup time, seconds per MB and break-even size against Hadoop."""
    return runs.compute_break_even(
        _load_timings(spark, data_dir), load(spark, data_dir, "book_lines")
    )


def run_time_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute run time variability for each dataset and engine."""
    return runs.compute_time_spread(_load_timings(spark, data_dir))


def run_failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed runs and compare mean run times with and without them."""
    return runs.compute_failure_impact(_load_timings(spark, data_dir))


def run_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that took more than three times the median for their dataset and engine."""
    return runs.find_outlier_runs(_load_timings(spark, data_dir))


def approx_run_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each engine's run times."""
    return runs.estimate_time_quantiles(_load_timings(spark, data_dir))
