"""Regression model for the run time of a word count on each engine."""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlex.operators.runs import ENGINES, get_successful_runs_with_sizes
from kithlex.storage.scratch import materialize_with_metrics

# Run time is startup overhead plus a per-byte cost, so log(time) is flat up to some input size and
# then grows with log(size). The model combines basis functions with knots at these sizes.
SIZE_KNOTS_BYTES = (1e3, 1e4, 1e5, 1e6)


def _build_feature_vector() -> Column:
    terms = [
        "1D",
        "double(iteration = 1)",
        *(f"log1p(n_bytes / {knot}D)" for knot in SIZE_KNOTS_BYTES),
    ]
    engine_terms = (
        f"if(engine = '{engine}', {term}, 0)" for engine in ENGINES for term in terms
    )
    return array_to_vector(F.expr(f"array({', '.join(engine_terms)})"))


def train(runs: DataFrame, model_path: str) -> None:
    """Fit and save a model from runs with `engine`, `iteration`, `n_bytes` and `elapsed_s`.

    Fitting on a log scale penalizes relative error, so neither huge inputs nor stalls dominate.
    """
    examples = runs.select(
        _build_feature_vector().alias("features"), F.log("elapsed_s").alias("label")
    )
    LinearRegression(solver="normal", regParam=1e-3).fit(examples).save(model_path)


def predict(runs: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's `predicted_s` to rows with `engine`, `iteration` and `n_bytes`."""
    model = LinearRegressionModel.load(model_path)
    scored = model.transform(runs.withColumn("features", _build_feature_vector()))
    return scored.select(*runs.columns, F.exp("prediction").alias("predicted_s"))


def predict_later_runs(
    timings: DataFrame, lines: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train on the successful runs before the cutoff and predict the remaining successful runs.

    Returns `run_id`, `engine`, `elapsed_s` and `predicted_s` for engines that have training data.
    """
    is_before_cutoff = F.col("started_ts") < F.lit(cutoff)
    runs, train_counts = materialize_with_metrics(
        get_successful_runs_with_sizes(timings, lines, "iteration", "started_ts").where(
            "elapsed_s > 0"
        ),
        **{
            engine: F.count_if(is_before_cutoff & (F.col("engine") == engine))
            for engine in ENGINES
        },
    )
    trained_engines = [engine for engine in ENGINES if train_counts[engine]]
    test_runs = runs.where(~is_before_cutoff & F.col("engine").isin(trained_engines))
    if trained_engines:
        train(runs.where(is_before_cutoff), model_path)
        test_runs = predict(test_runs, model_path)
    else:
        test_runs = test_runs.withColumn("predicted_s", F.lit(None).cast("double"))
    return test_runs.select("run_id", "engine", "elapsed_s", "predicted_s")
