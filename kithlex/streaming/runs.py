"""Aggregate daily metrics from a stream of run records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kithlex.functions.times import utc_date
from kithlex.operators.runs import get_valid_runs
from kithlex.storage.store import Store, Table
from kithlex.streaming.sink import build_upsert_writer

DAILY_RUN_TIMES = Table(
    "daily_run_times",
    "run_date DATE, engine STRING, n_runs BIGINT, n_failed BIGINT, mean_s DOUBLE, max_s DOUBLE",
    key=("run_date", "engine"),
)


def keep_daily_run_times(timings: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert run metrics per UTC day and engine into `DAILY_RUN_TIMES`.

    No watermark is set: a run or its duplicate may arrive arbitrarily late and must count once.
    """
    daily_metrics = (
        get_valid_runs(timings.where("started_ts IS NOT NULL"), "started_ts")
        .groupBy(utc_date("started_ts").alias("run_date"), "engine")
        .agg(
            F.expr("count(*) AS n_runs"),
            F.expr("count_if(failed) AS n_failed"),
            F.expr("avg(elapsed_s) AS mean_s"),
            F.expr("max(elapsed_s) AS max_s"),
        )
    )
    return build_upsert_writer(daily_metrics, store, DAILY_RUN_TIMES)
