"""Exact k-nearest-neighbour search over unit vectors, excluding existing friends.

Spherical k-means partitions the space into cells. Probing the cells with the nearest centroids
gives each user a lower bound on their k-th best score (the `floor` column). Every cell that could
contain such a score is then searched, so the result is exact.

Cells are serialized into bundles of bounded size, one per row. A tile pairs a bundle of query users
(`visitors`) with a bundle of candidates (`members`). Tasks read tiles directly from the
materialized bundles, so searching more cells does not shuffle more vectors. Within a tile, cosine
similarities are computed by matrix multiplication.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlex.executors import ship_package
from kithlex.operators.friends.network import Network
from kithlex.operators.ranking import top_k
from kithlex.operators.skew import spread
from kithlex.storage.scratch import materialize

# n users are clustered into sqrt(n) cells, capped at this value to bound the broadcast size.
MAX_CELLS = 1 << 16
K_MEANS_STEPS = 2
PROBES = 32

# A bundle holds about `TILES_PER_BUNDLE * TILE_SIZE` users and is split if it exceeds twice that.
TILE_SIZE = 2048
TILES_PER_BUNDLE = 4

# Number of similarity scores held in memory at a time.
_BLOCK_SCORES = 1 << 20

# A sentinel threshold below any cosine, and tolerances for rounding error in cosines and angles.
_NO_MIN_SCORE = -2.0
_SCORE_TOLERANCE = 1e-9
_FLOAT32_TOLERANCE = 1e-4
_ANGLE_TOLERANCE = 0.01

# Returns a boolean mask of the query users in a bundle that should search a given cell.
_VisitPredicate = Callable[[pa.Table, int], np.ndarray]


def find_nearest_non_friends(
    network: Network,
    vectors: DataFrame,
    k: int,
    probes: int = PROBES,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each user's `k` nearest non-friends by cosine similarity of `embedding`.

    The output has `user_id`, `rec_rank`, `candidate_id` and `score`. It is exact regardless of
    `probes`, which only affects the pruning thresholds. If the vectors are not tightly clustered,
    few cells can be pruned and nearly all pairs are scored.
    """
    ship_package(network.spark)
    centroids = _fit_k_means(vectors, min(math.isqrt(network.n_users), MAX_CELLS))
    users = _assign_bundles(
        network, vectors, centroids, probes, TILES_PER_BUNDLE * tile_size
    )
    members = _serialize_bundles(users.withColumn("floor", F.lit(_NO_MIN_SCORE))).toDF(
        "members"
    )
    # Each pass tightens the thresholds, so the next returns little more than `k` rows per user.
    neighbours = _search_tiles(
        members.withColumn("visitors", F.col("members")), _probes_cell, k
    )
    for visits in (_probes_cell, centroids.in_reach(users)):
        kth_neighbours = neighbours.where(F.col("rec_rank") == k)
        min_scores = kth_neighbours.select(
            "user_id", (F.col("score") - _SCORE_TOLERANCE).alias("floor")
        )
        visitors = _serialize_bundles(
            users.join(min_scores, "user_id", "left").fillna({"floor": _NO_MIN_SCORE})
        )
        tiles = visitors.toDF("visitors").crossJoin(
            members.hint("shuffle_replicate_nl")
        )
        neighbours = _search_tiles(tiles, visits, k)
    return materialize(neighbours)


class _Centroids:
    """Broadcast k-means centroids, used to assign each `embedding` to cells and to prune cells."""

    def __init__(self, vectors: DataFrame, centroids: list[list[float]]):
        unit_centroids = np.array(centroids, np.float32, ndmin=2)
        unit_centroids /= np.maximum(
            np.linalg.norm(unit_centroids, axis=1, keepdims=True), 1e-30
        )
        self._shared = vectors.sparkSession.sparkContext.broadcast(unit_centroids)
        self._count = len(centroids)

    def nearest(self, n_cells: int) -> Column:
        """Return the indices of the `n_cells` centroids nearest to `embedding`."""
        centroids_bc = self._shared

        def find_nearest_cells(embeddings: pa.Array) -> pa.Array:
            blocks = _split_into_blocks(_to_matrix(embeddings))
            cells = np.vstack(
                [
                    _top_k_indices(block @ centroids_bc.value.T, n_cells)
                    for block in blocks
                ]
            )
            return pa.ListArray.from_arrays(
                range(0, cells.size + 1, cells.shape[1]), cells.ravel()
            )

        return F.arrow_udf(find_nearest_cells, "array<long>")("embedding")

    def in_reach(self, members: DataFrame) -> _VisitPredicate:
        """Build a predicate for whether any member of a cell could meet a query user's `floor`.

        By the triangle inequality, the angle to a member is at least the angle to its centroid
        minus the cell's radius.
        """
        centroids_bc = self._shared
        radii = self._radii(members)

        def can_meet_threshold(visitors: pa.Table, cell: int) -> np.ndarray:
            min_angles = (
                _to_angles(_to_matrix(visitors["embedding"]) @ centroids_bc.value[cell])
                - radii[cell]
            )
            return (
                min_angles
                <= _to_angles(visitors["floor"].to_numpy()) + _ANGLE_TOLERANCE
            )

        return can_meet_threshold

    def _radii(self, members: DataFrame) -> np.ndarray:
        """Return the maximum angle between each centroid and the members of its cell.

        Empty cells get -inf, so they are always pruned.
        """
        centroids_bc = self._shared

        def angle_to_centroid(embeddings: pa.Array, cells: pa.Array) -> pa.Array:
            centroids = centroids_bc.value[cells.to_numpy()].astype(float)
            return pa.array(_to_angles(np.vecdot(_to_matrix(embeddings), centroids)))

        angle = F.arrow_udf(angle_to_centroid, "double")("embedding", "cell").alias(
            "angle"
        )
        radii = np.full(self._count, -np.inf)
        for cell, radius in (
            members.select("cell", angle).groupBy("cell").max("angle").collect()
        ):
            radii[cell] = radius
        return radii


def _fit_k_means(vectors: DataFrame, n_cells: int) -> _Centroids:
    """Fit spherical k-means on all vectors, initializing the centroids from pseudo-random users."""
    centroids = [
        row["embedding"] for row in vectors.orderBy(F.xxhash64("user_id")).take(n_cells)
    ]
    for _ in range(K_MEANS_STEPS if centroids else 0):
        sums_sql = ", ".join(
            f"sum(embedding[{dim}])" for dim in range(len(centroids[0]))
        )
        by_cell = vectors.withColumn(
            "cell", _Centroids(vectors, centroids).nearest(1)[0]
        ).groupBy("cell")
        centroids = [
            total
            for _, total in sorted(by_cell.agg(F.expr(f"array({sums_sql})")).collect())
        ]
    return _Centroids(vectors, centroids)


def _assign_bundles(
    network: Network,
    vectors: DataFrame,
    centroids: _Centroids,
    probes: int,
    bundle_size: int,
) -> DataFrame:
    """Add each vector's `cell`, `bundle`, `part` within the bundle, `probed` cells and `friends`.

    Each friendship is stored only on its lower-degree user, which keeps hub rows small.
    """
    endpoints_sql = "if(degree_a <= degree_b, array(user_a, user_b), array(user_b, user_a)) AS sides"
    friends = (
        network.edges_with_degrees.selectExpr(endpoints_sql)
        .groupBy(F.expr("sides[0] AS user_id"))
        .agg(F.expr("collect_list(sides[1]) AS friends"))
    )
    users = materialize(
        spread(vectors.select("user_id", "embedding"), "user_id")
        .join(friends, "user_id", "left")
        .withColumn("cell", centroids.nearest(1)[0])
        .withColumn("probed", centroids.nearest(probes).cast("array<int>"))
        .withColumn("bundle", F.col("cell") % (network.n_users // bundle_size + 1))
    )
    # Bundle sizes vary. Allowing twice the target size means few need to be split.
    part_counts = users.groupBy("bundle").agg(
        F.ceil(F.count("*") / (2 * bundle_size)).alias("n_parts")
    )
    part = F.expr("pmod(xxhash64(user_id), n_parts)")
    return (
        users.join(F.broadcast(part_counts), "bundle")
        .withColumn("part", part)
        .drop("n_parts")
    )


def _serialize_bundles(users: DataFrame) -> DataFrame:
    """Materialize one row per bundle part, with its users serialized as an Arrow IPC stream."""

    def serialize(bundle: pa.Table) -> pa.Table:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, bundle.schema) as stream:
            stream.write_table(
                bundle.sort_by([("cell", "ascending"), ("user_id", "ascending")])
            )
        return pa.table({"users": [sink.getvalue().to_pybytes()]})

    bundles = spread(users, "bundle", "part").groupBy("bundle", "part")
    return materialize(bundles.applyInArrow(serialize, "users binary"))


def _probes_cell(visitors: pa.Table, cell: int) -> np.ndarray:
    return (_to_matrix(visitors["probed"]) == cell).any(axis=1)


def _search_tiles(tiles: DataFrame, visits: _VisitPredicate, k: int) -> DataFrame:
    """Return each query user's top `k` non-friends that score at least their `floor`.

    Only the cells selected by `visits` are searched.
    """

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in zip(batch["visitors"], batch["members"]):
                visitors, members = (
                    pa.ipc.open_stream(bundle.as_py()).read_all() for bundle in tile
                )
                yield _search(visitors, members, visits, k)

    scored = tiles.mapInArrow(
        search_partition, "user_id long, candidate_id long, score double"
    )
    ranked = top_k(
        scored, ["user_id"], [F.desc("score"), "candidate_id"], k, "rec_rank"
    )
    return ranked.select("user_id", "rec_rank", "candidate_id", "score")


def _search(
    visitors: pa.Table, members: pa.Table, visits: _VisitPredicate, k: int
) -> pa.RecordBatch:
    user_ids, candidate_ids = (
        table["user_id"].to_numpy() for table in (visitors, members)
    )
    query_vectors, candidate_vectors = (
        _to_matrix(table["embedding"]) for table in (visitors, members)
    )
    min_scores = visitors["floor"].to_numpy()
    excluded = _find_excluded_indices(visitors, members)
    results = [(user_ids[:0], candidate_ids[:0], np.zeros(0))]
    cell_ranges = np.unique(
        members["cell"].to_numpy(), return_index=True, return_counts=True
    )
    for cell, start, size in zip(*cell_ranges):
        cell_vectors = candidate_vectors[start : start + size]
        excluded_rows, excluded_columns = excluded[
            :, slice(*np.searchsorted(excluded[1], [start, start + size]))
        ]
        for block in _prefilter_blocks(
            query_vectors,
            min_scores,
            np.flatnonzero(visits(visitors, cell)),
            cell_vectors,
        ):
            scores = query_vectors[block].astype(float) @ cell_vectors.astype(float).T
            in_block = np.isin(excluded_rows, block)
            scores[
                np.searchsorted(block, excluded_rows[in_block]),
                excluded_columns[in_block] - start,
            ] = -np.inf
            rows, columns = _top_k_above_threshold(scores, min_scores[block], k)
            results.append(
                (
                    user_ids[block[rows]],
                    candidate_ids[start + columns],
                    scores[rows, columns],
                )
            )
    column_names = ["user_id", "candidate_id", "score"]
    return pa.record_batch(list(map(np.concatenate, zip(*results))), column_names)


def _prefilter_blocks(
    query_vectors: np.ndarray,
    min_scores: np.ndarray,
    rows: np.ndarray,
    candidate_vectors: np.ndarray,
) -> list[np.ndarray]:
    """Return blocks of the `rows` whose best score meets their threshold, within tolerance.

    Uses float32, which is much faster than the float64 used for the final scores.
    """

    def split_rows(indices: np.ndarray) -> list[np.ndarray]:
        return np.array_split(
            indices, len(indices) * len(candidate_vectors) // _BLOCK_SCORES + 1
        )

    max_scores = np.concatenate(
        [
            (candidate_vectors @ query_vectors[block].T).max(axis=0)
            for block in split_rows(rows)
        ]
    )
    return split_rows(rows[max_scores >= min_scores[rows] - _FLOAT32_TOLERANCE])


def _find_excluded_indices(visitors: pa.Table, members: pa.Table) -> np.ndarray:
    """Return the row and column indices of self-pairs and friend pairs, sorted by column."""
    _, *self_pairs = np.intersect1d(
        visitors["user_id"], members["user_id"], return_indices=True
    )
    indices = np.hstack(
        [
            self_pairs,
            _find_friend_indices(visitors, members),
            _find_friend_indices(members, visitors)[::-1],
        ]
    )
    return indices[:, np.argsort(indices[1])]


def _find_friend_indices(sources: pa.Table, targets: pa.Table) -> list[np.ndarray]:
    """Return paired row indices of users in `sources` and of their `friends` in `targets`."""
    friend_indices = pc.index_in(
        pc.list_flatten(sources["friends"]), targets["user_id"]
    )
    pairs = pa.table(
        {"owner": pc.list_parent_indices(sources["friends"]), "friend": friend_indices}
    )
    return [indices.to_numpy() for indices in pairs.drop_null().columns]


def _top_k_above_threshold(
    scores: np.ndarray, min_scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top `k` scores that meet its threshold.

    Ties are broken by lowest column index.
    """
    mask = scores >= min_scores[:, None]
    if np.count_nonzero(mask) > k * len(scores):
        mask &= scores >= np.partition(scores, -k, axis=1)[:, [-k]]
    rows, columns = np.divmod(np.flatnonzero(mask), scores.shape[1])
    order = np.lexsort((-scores[rows, columns], rows))
    top_indices = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[top_indices], columns[top_indices]


def _to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(cosines.clip(-1, 1))


def _split_into_blocks(matrix: np.ndarray) -> list[np.ndarray]:
    return np.array_split(matrix, len(matrix) // 128 + 1)


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(embeddings).to_numpy().reshape(len(embeddings), -1)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top `k` scores, in no particular order."""
    if k >= scores.shape[1]:
        return np.broadcast_to(np.arange(scores.shape[1]), scores.shape)
    return np.argpartition(-scores, k, axis=1)[:, :k]
