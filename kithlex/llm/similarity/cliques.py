"""Count matches within a cluster of near duplicates without pairwise comparisons.

A cluster's core is the set of shingles present in a majority of its members. Two sets containing a
and b of the core's c shingles overlap in at least a + b - c. If this bound meets the threshold for
each of two sets paired with itself, it also does for the two together, so all such sets form a
clique. Only these proven comparisons are skipped; matches outside a clique are still searched for.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlex.llm.similarity.threshold import Threshold
from kithlex.llm.similarity.tiles import small_bucket_limit
from kithlex.llm.tasks import materialize
from kithlex.operators.skew import HotKeys


def clique_links(
    members: DataFrame, threshold: Threshold, block_size: int
) -> DataFrame | None:
    """Return each `node` in a large clique with its `root` and in-clique document matches (`links`).

    A node belongs to at most one clique. Returns `None` if no `home` bucket exceeds `block_size`.
    """
    home_shingle = F.get("shared", "home_at").alias("home")
    bucketed_sets = members.select("node", "copies", "size", "shared", home_shingle)
    bucket_sizes = bucketed_sets.groupBy("home").agg(F.count("*").alias("n"))
    clusters, metrics = materialize(
        bucket_sizes.where(F.col("n") > block_size), most=F.max("n")
    )
    if not metrics["most"]:
        return None
    hot_keys = HotKeys.find(clusters, ["home"], load="n", at_most=metrics["most"])
    core_matches, _ = materialize(
        _match_to_cores(
            bucketed_sets,
            _find_cluster_cores(bucketed_sets, clusters, hot_keys),
            hot_keys,
            threshold,
        )
    )
    cliques = (
        core_matches.groupBy("crowd")
        .agg(
            F.min("node").alias("root"),
            F.sum("copies").alias("total"),
            F.count("*").alias("n"),
        )
        .where(F.col("n") > small_bucket_limit(block_size))
    )
    return hot_keys.join(core_matches, cliques, ["crowd"]).selectExpr(
        "node", "root", "total - copies AS links"
    )


def _find_cluster_cores(
    bucketed_sets: DataFrame, clusters: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return each `shingle` present in more than half of the `n` members of a cluster (`crowd`).

    A core is therefore less than twice the average set size of its cluster.
    """
    shingles = hot_keys.join(bucketed_sets, clusters, ["home"]).select(
        "home", "n", F.explode("shared")
    )
    counts = (
        shingles.toDF("crowd", "n", "shingle").groupBy("crowd", "n", "shingle").count()
    )
    return materialize(counts.where("2 * count > n").drop("count"))[0]


def _match_to_cores(
    bucketed_sets: DataFrame, cores: DataFrame, hot_keys: HotKeys, threshold: Threshold
) -> DataFrame:
    """Return `node`, `copies` and the largest candidate cluster (`crowd`) meeting the overlap bound.

    Each set is checked against two cores: that of its `home` bucket, and that of the largest
    cluster whose core contains its home shingle. The second catches near duplicates that landed in
    another bucket because an edit changed their cluster's home shingle.
    """
    max_cluster = F.max(F.struct("n", "crowd")).alias("larger")
    largest_by_shingle = (
        cores.groupBy("shingle").agg(max_cluster).select("shingle", "larger.*")
    )
    candidate_clusters = largest_by_shingle.unionByName(
        cores.where("shingle = crowd")
    ).distinct()
    candidate_pairs = hot_keys.join(
        bucketed_sets, candidate_clusters.withColumnRenamed("shingle", "home"), ["home"]
    )
    core_arrays = cores.groupBy("crowd").agg(F.collect_list("shingle").alias("core"))
    overlap_lower_bound = 2 * F.size(F.array_intersect("shared", "core")).cast(
        "long"
    ) - F.size("core")
    return (
        hot_keys.join(candidate_pairs, core_arrays, ["crowd"])
        .where(threshold.is_met(overlap_lower_bound, F.col("size"), F.col("size")))
        .groupBy("node", "copies")
        .agg(max_cluster)
        .select("node", "copies", "larger.crowd")
    )
