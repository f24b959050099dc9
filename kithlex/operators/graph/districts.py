"""Merge friends' HyperLogLog sketches, splitting large networks into partitions (`district`)."""

import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlex.executors import ship_package
from kithlex.operators.friends.network import Network
from kithlex.operators.graph.cohesion import detect_communities
from kithlex.settings import SKETCHES_PER_TASK, task_count
from kithlex.storage.scratch import materialize

# An additional label propagation round would shuffle about as much data as it saves.
PARTITION_LABEL_ROUNDS = 4

# Large communities are split into chunks, sized so that about this many fill a partition.
CHUNKS_PER_PARTITION = 10

# Maximum sketches per Arrow batch returned from Python, not counting those of its last user.
SKETCHES_PER_BATCH = 3_000


class DirectExchange:
    """Sends a sketch of 2**`bits` registers along every edge, with no preprocessing."""

    def __init__(self, network: Network, bits: int):
        self._network, self._bits = network, bits

    def first_sketches(self) -> DataFrame:
        """Return each `user_id` with an initial `sketch` of that user and their friends."""
        sender_ids = self._network.degrees.selectExpr("user_id", "user_id AS sender_id")
        return (
            self._network.send(sender_ids)
            .transform(self._network.by_receiver)
            .groupBy("user_id")
            .agg(F.hll_sketch_agg("sender_id", self._bits).alias("sketch"))
        )

    def merge_friends(self, state: DataFrame) -> DataFrame:
        """Merge each user's `sketch` in `state` with the sketches of their friends."""
        passthrough_aggs = (
            F.expr(f"any_value({name}) FILTER (WHERE own) AS {name}")
            for name in _get_passthrough_columns(state)
        )
        return (
            self._network.send(materialize(state))
            .transform(self._network.by_receiver)
            .groupBy("user_id")
            .agg(F.hll_union_agg("sketch").alias("sketch"), *passthrough_aggs)
        )


class PartitionedExchange:
    """Exchanges sketches between partitions of one task each, co-locating communities.

    A sketch is compressed, shuffled once to each partition in which its user has friends, and
    copied to those friends locally. The task that merges a sketch also writes it to the next
    shuffle. The partitioning affects only performance, never which sketches a user receives.
    """

    def __init__(self, network: Network, bits: int):
        ship_package(network.spark)
        self._network, self._bits = network, bits
        self._pack = partial(pack_sketch, n_registers=1 << bits)
        n_sketches = network.n_arcs + network.n_users
        min_partitions = ceil(n_sketches / SKETCHES_PER_TASK.get(network.spark))
        self._n_districts = max(task_count(network.spark), min_partitions)
        self._routes = materialize(
            _build_routing_table(network, self._n_districts)
            .transform(network.by_receiver, self._n_districts)
            .groupBy("user_id", "district")
            .agg(F.collect_list("receiver").alias("receivers"))
        )

    def first_sketches(self) -> DataFrame:
        """Return each `user_id` with an initial `sketch` of that user and their friends.

        Also includes the user's partition (`home`) and their friends' partitions (`districts`),
        which `merge_friends` requires.
        """
        return (
            self._network.by_receiver(self._routes, self._n_districts)
            .withColumn("receiver", F.explode("receivers"))
            .groupBy("user_id")
            .agg(
                F.hll_sketch_agg("receiver", self._bits).alias("sketch"),
                F.expr("any_value(district) FILTER (WHERE receiver = user_id) AS home"),
                F.collect_set("district").alias("districts"),
            )
        )

    def merge_friends(self, state: DataFrame) -> DataFrame:
        """Merge each user's `sketch` in `state` with the sketches of their friends."""
        passthrough_expr = f"if(district = home, struct({', '.join(_get_passthrough_columns(state))}), NULL) AS kept"
        messages = (
            _transcode_sketches(state, self._pack)
            .withColumn("district", F.explode_outer("districts"))
            .selectExpr("district", "user_id", "sketch", passthrough_expr)
        )
        # Co-partition both tables so the join and grouping need no further shuffle.
        messages, routes = (
            df.repartitionById(self._n_districts, "district")
            for df in (messages, self._routes)
        )
        schema = messages.selectExpr(
            "user_id", "kept", "array(sketch) AS sketches"
        ).schema
        # Merge within each row: a grouped aggregation after the UDF would reshuffle the sketches.
        union_expr = "aggregate(sketches, binary(NULL), (a, b) -> nvl(hll_union(a, b), b)) AS sketch"
        merged = (
            messages.join(routes.hint("merge"), ["district", "user_id"])
            .groupBy("district")
            .applyInArrow(_group_sketches_by_receiver, schema)
            .selectExpr("user_id", union_expr, "kept.*")
        )
        return self._reunite_hubs(merged) if self._network.hubs else merged

    def _reunite_hubs(self, partial_sketches: DataFrame) -> DataFrame:
        """Merge each hub's partial sketches across partitions. Only hub rows are shuffled."""
        partial_sketches = _transcode_sketches(
            materialize(_transcode_sketches(partial_sketches, self._pack)),
            unpack_sketch,
        )
        is_hub = self._network.hubs.holds(["user_id"])
        passthrough_aggs = (
            F.any_value(name, True).alias(name)
            for name in _get_passthrough_columns(partial_sketches)
        )
        union_agg = F.hll_union_agg("sketch").alias("sketch")
        hub_sketches = (
            partial_sketches.where(is_hub)
            .groupBy("user_id")
            .agg(union_agg, *passthrough_aggs)
        )
        return partial_sketches.where(~is_hub).unionByName(hub_sketches)


def choose_sketch_exchange(
    network: Network, bits: int
) -> DirectExchange | PartitionedExchange:
    """Choose an exchange by network size. Partitioning does not pay off if one task is enough."""
    is_small = network.n_arcs + network.n_users <= SKETCHES_PER_TASK.get(network.spark)
    return (
        DirectExchange(network, bits)
        if is_small
        else PartitionedExchange(network, bits)
    )


def _get_passthrough_columns(state: DataFrame) -> list[str]:
    return [name for name in state.columns if name not in ("user_id", "sketch")]


def _build_routing_table(network: Network, n_partitions: int) -> DataFrame:
    """Map each `user_id` to every `receiver` (self or friend) and its partition (`district`).

    Higher-degree users are hashed across more chunks of their community to limit the load per
    chunk. Messages from friends to a hub are spread across all partitions.
    """
    target_chunk_load = (network.n_arcs + network.n_users) // (
        n_partitions * CHUNKS_PER_PARTITION
    ) + 1
    chunk_expr = f"pmod(xxhash64(user_id), ceil(community_size * (n_friends + 1) / {target_chunk_load}))"
    partition_expr = (
        f"int(pmod(hash(community_id) + {chunk_expr}, {n_partitions})) AS district"
    )
    users = detect_communities(network, PARTITION_LABEL_ROUNDS, n_partitions).join(
        network.degrees, "user_id"
    )
    receiver_partitions = network.send(
        users.selectExpr("user_id", "user_id AS resident", partition_expr)
    )
    is_sent_to_hub = network.hubs.holds(["resident"]) & ~F.col("own")
    hashed_partition = F.pmod(F.hash("user_id"), F.lit(n_partitions))
    partition_id = F.when(is_sent_to_hub, hashed_partition).otherwise(F.col("district"))
    return receiver_partitions.select(
        "user_id", F.col("resident").alias("receiver"), partition_id.alias("district")
    )


def _group_sketches_by_receiver(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Group a partition's messages into one row per receiver with all its incoming `sketches`."""
    messages = pa.concat_batches(list(batches))
    sketches = _map_bytes(unpack_sketch, messages["sketch"])
    receivers = messages["receivers"].flatten().to_numpy()
    message_indices = pc.list_parent_indices(messages["receivers"]).to_numpy()
    senders = messages["user_id"].to_numpy()[message_indices]
    # Sort each receiver's self-message first. Only hubs outside their home partition have none.
    sort_indices = np.lexsort((senders, senders != receivers, receivers))
    receivers = receivers[sort_indices]
    message_indices = message_indices[sort_indices]
    senders = senders[sort_indices]
    user_ids, group_starts = np.unique(receivers, return_index=True)
    passthrough = messages["kept"].take(
        pa.array(message_indices[group_starts], mask=senders[group_starts] != user_ids)
    )
    offsets = np.append(group_starts, len(message_indices))
    _, batch_starts = np.unique(group_starts // SKETCHES_PER_BATCH, return_index=True)
    for start, end in pairwise([*batch_starts, len(user_ids)]):
        batch_sketches = sketches.take(message_indices[offsets[start] : offsets[end]])
        sketch_lists = pa.ListArray.from_arrays(
            offsets[start : end + 1] - offsets[start], batch_sketches
        )
        columns = {
            "user_id": user_ids[start:end],
            "kept": passthrough[start:end],
            "sketches": sketch_lists,
        }
        yield pa.record_batch(columns)


def pack_sketch(sketch: bytes, n_registers: int) -> bytes:
    """Losslessly compress a sketch's registers and prepend a byte holding their offset.

    Registers have few distinct values in random order, which suits Huffman coding but not the
    shuffle's LZ4 codec. Sparse sketches store hashes instead of registers and stay uncompressed.
    """
    header_size = len(sketch) - n_registers
    if not 0 < header_size < 256:
        return b"\0" + sketch
    compressor = zlib.compressobj(wbits=-9, memLevel=5, strategy=zlib.Z_HUFFMAN_ONLY)
    return (
        bytes([header_size])
        + sketch[:header_size]
        + compressor.compress(sketch[header_size:])
        + compressor.flush()
    )


def unpack_sketch(packed: bytes) -> bytes:
    """Restore the original sketch from the output of `pack_sketch`."""
    header_size, payload = packed[0], packed[1:]
    return (
        payload[:header_size] + zlib.decompress(payload[header_size:], -9)
        if header_size
        else payload
    )


def _transcode_sketches(df: DataFrame, code: Callable[[bytes], bytes]) -> DataFrame:
    def transcode(sketches: pa.Array) -> pa.Array:
        return _map_bytes(code, sketches)

    return df.withColumn("sketch", F.arrow_udf(transcode, "binary")("sketch"))


def _map_bytes(code: Callable[[bytes], bytes], values: pa.Array) -> pa.Array:
    return pa.array(map(code, values.to_pylist()), values.type)
