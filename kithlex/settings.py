"""Tuning settings read from the Spark session. They affect query plans, never results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """A positive integer setting that can be overridden with `--conf` or `spark.conf.set`."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be positive, not {value}")
        return value


# Skew threshold: a join or window key with more rows than this is split across tasks.
HOT_KEY_ROWS = Setting("spark.kithlex.hotKeyRows", 100_000)

# Maximum length of a list that is exploded into pairs when ranking; longer lists are pooled.
SHORT_LIST_SIZE = Setting("spark.kithlex.shortListSize", 3_000)

# Members with more co-occurring partners than this, including duplicates, are aggregated by pair.
PARTNERS_PER_TASK = Setting("spark.kithlex.partnersPerTask", 250_000)

# Number of each member's longest lists to pool. A member belongs to at most 2**n - 1 pools.
POOLED_LISTS = Setting("spark.kithlex.pooledLists", 6)

# Target bytes of text per task when counting or indexing the words of whole files.
TEXT_PER_TASK = Setting("spark.kithlex.textPerTask", 8 << 20)

# Approximate limit on rows broadcast from a growing table, such as the most frequent words.
BROADCAST_ROWS = Setting("spark.kithlex.broadcastRows", 500_000)

# Target number of sketches per task when merging friends' sketches.
SKETCHES_PER_TASK = Setting("spark.kithlex.sketchesPerTask", 200_000)

# Approximate maximum bucket size for stored tables. Lookups read whole buckets.
BUCKET_BYTES = Setting("spark.kithlex.bucketBytes", 32 << 20)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def task_count(spark: SparkSession) -> int:
    """Return the task count for work whose cost Spark cannot estimate from its input size.

    The count is based on the session's shuffle partitions. It is capped in local mode, where
    more than a few tasks per core brings no benefit.
    """
    sc = spark.sparkContext
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), sc.defaultParallelism
    )
    return min(num_tasks, 4 * sc.defaultParallelism) if is_local(spark) else num_tasks
