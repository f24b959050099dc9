"""Assign shards by weighted rendezvous hashing over a tree of regions, racks and shards.

Keys are routed from the root down. At each level, every child draws an exponential waiting time
from a hash of the key, divided by the child's capacity, and the child with the smallest is chosen.
A topology change therefore only moves keys into, out of or within the affected subtree.

A shard whose weight is below its capacity rejects the excess keys (rejection sampling). The key's
region then draws its next waiting time while the other regions keep theirs, and the key is routed
again. Each shard thus receives keys in proportion to its weight, and activating, draining or
reweighting a shard never moves a key between two other shards.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kithlex.executors import ship_package
from kithlex.llm.arrays import GOLDEN_GAMMA, mix64
from kithlex.settings import task_count


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. A weight of 0 reserves capacity for future growth."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    capacity: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """The shard topology used for key placement. Shard order does not matter."""

    shards: Sequence[Shard]

    def __post_init__(self) -> None:
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("shard numbers must differ")
        if not all(0 <= s.weight <= s.capacity and s.capacity > 0 for s in self.shards):
            raise ValueError(
                "a shard needs a positive capacity, and a weight from 0 up to it"
            )
        if not any(shard.weight for shard in self.shards):
            raise ValueError("some shard must have a positive weight")

    @classmethod
    def uniform(
        cls, n_shards: int, rack_size: int = 4, racks_per_region: int = 2
    ) -> "ShardTree":
        """Build equally weighted shards numbered from 0. Adding a shard only moves keys into it."""
        region_size = rack_size * racks_per_region
        shard_numbers = range(-(-n_shards // region_size) * region_size)
        shards = [
            Shard(n, f"region-{n // region_size}", f"rack-{n // rack_size}")
            for n in shard_numbers
        ]
        return cls(shards).reweighted(dict.fromkeys(shard_numbers[n_shards:], 0))

    def reweighted(self, weights: Mapping[int, float]) -> "ShardTree":
        """Return a copy with the given shard weights, increasing capacities where needed."""
        shards = (
            (shard, weights.get(shard.number, shard.weight)) for shard in self.shards
        )
        return ShardTree(
            [replace(s, weight=w, capacity=max(s.capacity, w)) for s, w in shards]
        )

    def place(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard number for each unsigned 64-bit key."""
        regions = _group_by_level(self.shards, "region")
        hashes = np.array(
            [mix64(keys ^ _path_seed("region", name)) for name in regions]
        )
        arrival_times = np.array(
            [
                _weighted_exponential_draw(row, shards)
                for row, shards in zip(hashes, regions.values())
            ]
        )
        assignments = np.zeros(len(keys), np.int32)
        pending = np.arange(len(keys))
        while len(pending):
            selected_regions = arrival_times[:, pending].argmin(axis=0)
            rejected = []
            for region, shards in enumerate(regions.values()):
                rows = pending[selected_regions == region]
                assignments[rows], accepted = _route_to_shards(
                    hashes[region, rows], shards, ("rack", "number")
                )
                rows = rows[~accepted]
                hashes[region, rows] = mix64(hashes[region, rows] + GOLDEN_GAMMA)
                arrival_times[region, rows] += _weighted_exponential_draw(
                    hashes[region, rows], shards
                )
                rejected.append(rows)
            pending = np.concatenate(rejected)
        return assignments


def shard_for_key(key: Column, tree: ShardTree) -> Column:
    """Return the shard for a key of any type. Equal keys share a shard, as do all nulls."""
    ship_package(SparkSession.active())

    def place(hashes: pa.Array) -> pa.Array:
        return pa.array(tree.place(hashes.to_numpy().view(np.uint64)))

    return F.arrow_udf(place, "int")(F.xxhash64(key))


def assign_shards(df: DataFrame, tree: ShardTree, key: str = "doc_id") -> DataFrame:
    """Add each row's `shard` and its `slot`, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the whole row, giving each shard a deterministic pseudorandom
    order. Hash slices are numbered in parallel, even when one hot key accounts for most rows.
    Duplicate rows get adjacent slots. Null, empty and long values are processed normally, and empty
    input returns no rows. Existing `shard` or `slot` columns are replaced. `df` is read twice.
    """
    slice_bits = (4 * task_count(df.sparkSession)).bit_length()
    row_struct = F.struct(df.colRegex("`(?i)(?!(shard|slot)$).*`"))
    # Spark cannot hash or sort maps, so serialise rows that contain them to JSON.
    content = F.to_json("row") if "map<" in df.schema.simpleString() else F.col("row")
    sharded_df = (
        df.select(
            row_struct.alias("row"), shard_for_key(F.col(key), tree).alias("shard")
        )
        .withColumn("order", F.xxhash64(content))
        .withColumn("slice", F.shiftright("order", 64 - slice_bits))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy("slice")
    ) - F.col("count")
    slice_offsets = (
        sharded_df.groupBy("shard", "slice")
        .count()
        .withColumn("first", preceding_count)
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "slice").orderBy("order", content)
    )
    return sharded_df.join(slice_offsets, ["shard", "slice"]).select(
        "row.*", "shard", (F.col("first") + row_number - 1).alias("slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write `assign_shards` output to a new directory as Parquet files of contiguous slots."""
    partitioned_df = sharded_df.repartitionByRange(
        task_count(sharded_df.sparkSession), "shard", "slot"
    )
    partitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _route_to_shards(
    hashes: np.ndarray, shards: list[Shard], levels: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Route each hash through a subtree, returning its shard and whether the shard accepts it."""
    if not levels or not len(hashes):
        accepted = (
            _hash_to_uniform(mix64(hashes ^ _path_seed("accept"))) * shards[0].capacity
            <= shards[0].weight
        )
        return np.full(len(hashes), shards[0].number), accepted
    children = _group_by_level(shards, levels[0])
    wait_times = [
        _weighted_exponential_draw(mix64(hashes ^ _path_seed(levels[0], name)), subtree)
        for name, subtree in children.items()
    ]
    selected_children = np.argmin(wait_times, axis=0)
    shard_numbers = np.zeros(len(hashes), np.int32)
    accepted = np.zeros(len(hashes), bool)
    for child, subtree in enumerate(children.values()):
        mask = selected_children == child
        shard_numbers[mask], accepted[mask] = _route_to_shards(
            hashes[mask], subtree, levels[1:]
        )
    return shard_numbers, accepted


def _group_by_level(
    shards: Sequence[Shard], level: str
) -> dict[str | int, list[Shard]]:
    groups: dict[str | int, list[Shard]] = {}
    for shard in shards:
        groups.setdefault(getattr(shard, level), []).append(shard)
    return groups


def _path_seed(*path: str | int) -> np.uint64:
    return np.uint64(xxhash.xxh3_64_intdigest("/".join(map(str, path)).encode()))


def _hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    """Map hashes to uniform floats in (0, 1]."""
    return ((hashes >> 11) + 1) / 2.0**53


def _weighted_exponential_draw(
    hashes: np.ndarray, shards: Sequence[Shard]
) -> np.ndarray:
    return -np.log(_hash_to_uniform(hashes)) / sum(shard.capacity for shard in shards)
