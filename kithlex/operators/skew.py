"""Salted and broadcast joins for data with skewed keys."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlex.settings import BROADCAST_ROWS, HOT_KEY_ROWS, task_count

# Maximum number of hot keys to track, heaviest first. Any remaining key holds at most
# 1/10,000 of the load and takes the unsalted path, with the same result.
MAX_HOT_KEYS = 10_000


@dataclass(frozen=True)
class HotKeys:
    """Keys with too much data for one task. `loads` maps each key's 64-bit hash to its load.

    Hashing keeps the set small for any key type. A collision only causes a cold key to be salted.
    """

    loads: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def find(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        load: str = "1",
        above: int | None = None,
        at_most: int | None = None,
    ) -> "HotKeys":
        """Find the keys for which the SQL expression `load` sums to more than `above`.

        `at_most` is a known upper bound on any key's load. The scan is skipped if it does not
        exceed the threshold.
        """
        threshold = HOT_KEY_ROWS.get(rows.sparkSession) if above is None else above
        if at_most is not None and at_most <= threshold:
            return cls()
        top_keys = (
            rows.groupBy(F.xxhash64(*keys).alias("hash"))
            .agg(F.expr(f"sum({load}) AS load"))
            .where(f"load > {threshold}")
            .orderBy(F.desc("load"), "hash")
            .take(MAX_HOT_KEYS)
        )
        return cls({row["hash"]: row["load"] for row in top_keys})

    def __bool__(self) -> bool:
        return bool(self.loads)

    def __or__(self, other: "HotKeys") -> "HotKeys":
        return HotKeys(Counter(self.loads) | Counter(other.loads))

    def holds(self, keys: Sequence[str]) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        return (
            F.expr(_build_key_hash_predicate(keys, self.loads))
            if self
            else F.lit(False)
        )

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join `rows` to a `lookup` table with few rows per key, salting the hot keys.

        Supports inner, left, semi and anti joins. A hot key's rows are distributed across many
        tasks, and only that key's lookup rows are replicated to each. The salt is a hash of the
        row, so it is deterministic across task retries.
        """
        if not self:
            return rows.join(lookup, list(keys), how)
        n_salts = self._ways(keys, task_count(rows.sparkSession))
        salted = rows.withColumn("_salt", F.pmod(F.hash(*rows.columns), n_salts))
        replicated = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")

    def _ways(self, keys: Sequence[str], n_tasks: int) -> Column:
        """Return each key's salt bucket count: a power of two above its share of the tasks.

        The hot keys have about twice as many buckets in total as there are tasks, so a small
        lookup table stays small after replication.
        """
        total_load = sum(self.loads.values())
        tiers = defaultdict(list)
        for key_hash, load in self.loads.items():
            tiers[1 << max(n_tasks * load // total_load, 1).bit_length()].append(
                key_hash
            )
        cases = (
            f"WHEN {_build_key_hash_predicate(keys, hashes)} THEN {n_salts}"
            for n_salts, hashes in tiers.items()
        )
        return F.expr(f"CASE {' '.join(cases)} ELSE 1 END")


def _build_key_hash_predicate(keys: Sequence[str], hashes: Iterable[int]) -> str:
    return (
        f"xxhash64({', '.join(keys)}) IN ({', '.join(f'{value}L' for value in hashes)})"
    )


def skew_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Detect hot keys in `rows` and salt them in the join to `lookup`. Reads `rows` twice."""
    return HotKeys.find(rows, keys).join(rows, lookup, keys, how)


def split_lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, load: str
) -> list[DataFrame]:
    """Split an inner join into a broadcast join for frequent keys and a regular join for any rest.

    `lookup` should be materialized, with the column named by `load` counting the `rows` per key.
    A bounded number of the most used lookup rows is broadcast, so only `rows` with rare keys are
    shuffled.
    """
    broadcast_budget = BROADCAST_ROWS.get(rows.sparkSession)
    # The collect is small: n rows produce at most sqrt(2 * n) distinct loads.
    for frequency, n_rows in sorted(
        lookup.groupBy(load).agg(F.count("*")).collect(), reverse=True
    ):
        broadcast_budget -= n_rows
        if broadcast_budget < 0:
            frequent = lookup.where(F.col(load) > frequency)
            rare = lookup.where(F.col(load) <= frequency)
            unmatched = rows.join(F.broadcast(frequent.select(key)), key, "left_anti")
            return [rows.join(F.broadcast(frequent), key), unmatched.join(rare, key)]
    return [rows.join(F.broadcast(lookup), key)]


def lookup_join(rows: DataFrame, lookup: DataFrame, key: str, load: str) -> DataFrame:
    """Inner join `rows` to `lookup` by unioning the results of `split_lookup_join`."""
    return union_all(split_lookup_join(rows, lookup, key, load))


def spread(rows: DataFrame, *keys: Column | str, at_least: int = 1) -> DataFrame:
    """Repartition before a row explosion, since Spark would size partitions by the input alone."""
    return rows.repartition(max(task_count(rows.sparkSession), at_least), *keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names."""
    return reduce(DataFrame.unionByName, dfs)
