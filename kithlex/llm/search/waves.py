"""Search shards with query blocks in waves, pruning with each query's k-th best score so far."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from kithlex.llm.search.ball_tree import BallTree, TopK
from kithlex.llm.tasks import map_group_pairs, materialize

# Each wave multiplies the number of searched shards by this factor. It therefore yields about
# _WAVE_GROWTH * k candidates per query, regardless of how many shards it covers.
_WAVE_GROWTH = 8

# By the Cauchy-Schwarz inequality, scores fit in 64 bits when squared norms are below these limits.
_MAX_SQUARED_NORM = {"long": 9.2e18, "double": 1.7e308}


def quantise(vector: Column, steps: int = 64) -> Column:
    """Map each component to `floor(steps * x)`, or null if it is null, non-finite or too large."""
    scaled = F.transform(vector, lambda x: x.cast("double") * steps)
    return F.transform(scaled, lambda x: F.when(F.abs(x) < 2.0**63, F.floor(x)))


def top_k(
    queries: DataFrame, vectors: DataFrame, k: int, tile_values: int = 1 << 21
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's `k` highest inner products.

    Both inputs need `vec_id` and an `embedding` array. Scores are exact 64-bit integers if both
    embeddings are integral, and doubles otherwise. A query never matches its own ID and returns
    fewer than `k` rows if there are too few vectors. Ties go to the smaller ID. Shorter vectors
    are zero-padded.

    Rows are skipped if their ID or vector is null, or if a component is null, non-finite or large
    enough to overflow a score. Duplicate vectors all remain candidates, while queries are
    deduplicated by ID, keeping the lexicographically smallest vector. Other columns are ignored.
    The result is empty if either input is empty.

    Each task processes one shard of about `tile_values` components and one block of queries. A
    block searches a single shard first, and later waves use the k-th score so far as a threshold.
    """
    if k < 1:
        raise ValueError("k must be positive")
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    )
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    size_aggs = {
        "n": F.count("*"),
        "width": F.coalesce(F.max(F.size("embedding")), F.lit(0)),
    }
    vectors, vector_metrics = materialize(
        _filter_valid_vectors(vectors, score_type), **size_aggs
    )
    grouped_queries = _filter_valid_vectors(queries, score_type).groupBy(
        F.col("vec_id").alias("query_id")
    )
    queries, query_metrics = materialize(
        grouped_queries.agg(F.min("embedding").alias("embedding")), **size_aggs
    )

    width = max(vector_metrics["width"], query_metrics["width"], 16)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        vector_metrics["n"] * width // tile_values + 1,
        min(parallelism, vector_metrics["n"] // 256),
    )
    n_blocks = 4 * query_metrics["n"] * (width + k) // tile_values + 1
    queries = queries.withColumn(
        "block", F.pmod(F.xxhash64("query_id"), F.lit(n_blocks))
    )
    shard = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n_shards))
    replicated_vectors = vectors.withColumn("shard", shard).withColumn(
        "block", _explode_range(0, n_blocks)
    )
    replicated_vectors = replicated_vectors.withColumn(
        "turn", F.pmod(F.col("shard") - F.col("block"), F.lit(n_shards))
    )
    tile = F.col("block") * n_shards + F.col("turn")
    schema = f"query_id long, vec_id long, score {score_type}"

    top_matches = _rank_top_k(
        vectors.sparkSession.createDataFrame([], schema).limit(0), k
    )
    wave_start = 0
    while wave_start < n_shards:
        wave_stop = min(max(wave_start * _WAVE_GROWTH, 1), n_shards)
        queries_with_threshold = queries.join(
            top_matches.where(F.col("rank") == k), "query_id", "left"
        )
        candidates = map_group_pairs(
            queries_with_threshold.withColumn(
                "turn", _explode_range(wave_start, wave_stop)
            ).withColumn("tile", tile),
            replicated_vectors.where(
                F.col("turn").between(wave_start, wave_stop - 1)
            ).withColumn("tile", tile),
            "tile",
            partial(_search_tile, k=k),
            schema,
        )
        top_matches = materialize(
            _rank_top_k(top_matches.drop("rank").union(candidates), k)
        )[0]
        wave_start = wave_stop
    return top_matches


def _explode_range(start: int, stop: int) -> Column:
    return F.explode(F.sequence(F.lit(start).cast("long"), F.lit(stop - 1)))


def _filter_valid_vectors(df: DataFrame, score_type: str) -> DataFrame:
    embedding = F.col("embedding").cast("array<double>")
    squared_norm = F.aggregate(embedding, F.lit(0.0), lambda acc, x: acc + x * x)
    return df.where(
        F.isnotnull("vec_id") & (squared_norm < _MAX_SQUARED_NORM[score_type])
    ).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{score_type}>")
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k)


def _search_tile(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """Search one shard for one block of queries.

    Each query's `score` and `vec_id` are those of its current k-th best candidate, or null.
    """
    if not len(queries) or not len(vectors):
        return queries.select(["query_id", "vec_id", "score"])[:0]
    lengths_by_table = (
        pc.list_value_length(table["embedding"]) for table in (queries, vectors)
    )
    width = max(pc.max(lengths).as_py() for lengths in lengths_by_table)
    query_matrix = _to_matrix(queries["embedding"], width)
    int64_max = np.iinfo(np.int64).max
    thresholds = queries["score"].fill_null(
        -int64_max if query_matrix.dtype.kind == "i" else -np.inf
    )
    results = TopK(
        thresholds.to_numpy(), queries["vec_id"].fill_null(int64_max).to_numpy(), k
    )
    query_ids = queries["query_id"].to_numpy()
    tree = BallTree(
        vectors["vec_id"].to_numpy(), _to_matrix(vectors["embedding"], width)
    )
    tree.search(query_ids, query_matrix, results)
    query_indices, scores, ids = results.found()
    return pa.table(
        {"query_id": query_ids[query_indices], "vec_id": ids, "score": scores}
    )


def _to_matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    values = pc.list_flatten(column).to_numpy()
    lengths = pc.list_value_length(column).to_numpy()
    matrix = np.zeros((len(column), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix
