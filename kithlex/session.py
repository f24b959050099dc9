"""SparkSession builder with defaults tuned for these jobs.

All library functions also work with a caller-provided session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static configs that cannot be changed after the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of each column costs more than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied unless overridden by the cluster config, `--conf` or the caller.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, which vector sums would otherwise generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Keep streaming state on disk, since a vocabulary or set of seen IDs can outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `overrides` take precedence over all other settings."""
    options = {**STARTUP_SETTINGS, **(overrides or {})}
    spark = SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if key not in options and not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
