"""Triangle enumeration, clustering coefficients, friend circles and triadic closure rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlex.functions.ids import PAIR_COLUMNS
from kithlex.operators.friends.network import Network
from kithlex.operators.graph.components import label_components
from kithlex.operators.skew import spread
from kithlex.storage.scratch import materialize

# With this many sampled wedges, the standard error of a closure rate is at most 0.0016.
WEDGE_SAMPLE_SIZE = 100_000


def find_triangles(network: Network) -> DataFrame:
    """Return one row per triangle, with vertices `a`, `b` and `c`.

    Each edge is oriented toward its higher-degree endpoint, and each triangle is found from its
    lowest-degree vertex. This limits skew from hubs: with m edges, no out-degree exceeds
    sqrt(2m).
    """
    return _find_triangle_vertices(network, network.edges_with_degrees).select(
        "a", "b", "c"
    )


def get_triangle_edges(
    network: Network, edge_values: DataFrame, column: str
) -> DataFrame:
    """Return the three edges of each triangle from `find_triangles` as the array `sides`.

    Each edge is a struct of its value of `column` in `edge_values` and its `lower` and `upper`
    endpoints, ordered by degree.
    """
    triangles = _find_triangle_vertices(
        network, network.edges_with_degrees.join(edge_values, PAIR_COLUMNS), column
    )
    edge_exprs = (
        f"struct({src}_{column}[int(array_position({src}_above, {dst})) - 1] AS {column},"
        f" {src} AS lower, {dst} AS upper)"
        for src, dst in ("ab", "ac", "bc")
    )
    return triangles.selectExpr(f"array({', '.join(edge_exprs)}) AS sides")


def _find_triangle_vertices(
    network: Network, edges: DataFrame, *edge_columns: str
) -> DataFrame:
    """Return vertices `a`, `b` and `c`, with arrays describing the out-edges of `a` and `b`."""
    array_columns = ["above", *edge_columns]
    adjacency = materialize(
        edges.withColumn("a", F.expr("if(degree_a <= degree_b, user_a, user_b)"))
        .withColumn("above", F.expr("if(a = user_a, user_b, user_a)"))
        .groupBy("a")
        .agg(F.collect_list(F.struct(*array_columns)).alias("arcs"))
        .select(
            "a", *(F.col("arcs")[name].alias(f"a_{name}") for name in array_columns)
        )
    )
    oriented_edges = spread(adjacency).selectExpr("*", "explode(a_above) AS b")
    b_adjacency = adjacency.toDF("b", *(f"b_{name}" for name in array_columns))
    return network.hubs.join(oriented_edges, b_adjacency, ["b"]).selectExpr(
        "*", "explode(array_intersect(a_above, b_above)) AS c"
    )


def compute_clustering_coefficients(network: Network) -> DataFrame:
    """Return each user's `n_triangles` and local clustering coefficient (`clustering`)."""
    triangle_counts = (
        find_triangles(network)
        .selectExpr("explode(array(a, b, c)) AS user_id")
        .groupBy("user_id")
        .agg(F.count("*").alias("n_triangles"))
    )
    return (
        network.degrees.join(triangle_counts, "user_id", "left")
        .fillna(0, ["n_triangles"])
        .selectExpr(
            "*",
            "try_divide(n_triangles, n_friends * ((n_friends - 1) / 2)) AS clustering",
        )
    )


def find_friend_circles(network: Network) -> DataFrame:
    """Return `user_id`, `circle_id` and `circle_size` for each of a user's friend circles.

    A circle is a connected component of the subgraph induced by one user's friends, identified
    by its smallest member id.
    """
    ego_edges = find_triangles(network).selectExpr(
        "stack(3, a, b, c, b, a, c, c, a, b) AS (user_id, user_a, user_b)"
    )
    labels = label_components(materialize(ego_edges), scope=["user_id"])
    return (
        network.arcs.toDF("user_id", "node")
        .join(labels, ["user_id", "node"], "left")
        .groupBy("user_id", F.coalesce("label", "node").alias("label"))
        .agg(F.min("node").alias("circle_id"), F.count("*").alias("circle_size"))
        .drop("label")
    )


def estimate_closure_rates(
    network: Network, sample_size: int = WEDGE_SAMPLE_SIZE
) -> DataFrame:
    """Estimate how often two friends of a user are friends, binned by that user's degree.

    Returns each bin's lower bound `min_friends` (a power of two), exact `n_users` and `n_wedges`,
    and `est_closed_share`. Each user's friends are hashed into enough buckets that about
    `sample_size` wedges per bin have both endpoints in the same bucket. Sampling is uniform within
    a bin, and bins with fewer wedges are counted in full. This keeps buckets small even for hubs.
    """
    binned_users = network.degrees.where("n_friends > 1").selectExpr(
        "*", "shiftleft(1L, length(bin(n_friends)) - 1) AS min_friends"
    )
    degree_bins = materialize(
        binned_users.groupBy("min_friends").agg(
            F.expr("count(*) AS n_users"),
            F.expr("sum(n_friends * (n_friends - 1) div 2) AS n_wedges"),
        )
    )
    # Safe to broadcast: there are at most 63 bins.
    users = binned_users.join(F.broadcast(degree_bins), "min_friends").selectExpr(
        "user_id",
        "min_friends",
        f"greatest(n_wedges div {sample_size}, 1) AS n_buckets",
    )
    arcs = network.arcs_of(users).selectExpr(
        "*", "pmod(xxhash64(user_id, friend_id), n_buckets) AS bucket"
    )
    wedges = (
        spread(arcs, "user_id", "bucket")
        .groupBy("min_friends", "user_id", "bucket")
        .agg(F.sort_array(F.collect_list("friend_id")).alias("ends"))
        .selectExpr("min_friends", "ends", "posexplode(ends) AS (position, user_a)")
        .selectExpr("*", "explode(slice(ends, position + 2, size(ends))) AS user_b")
    )
    closure_rates = (
        wedges.join(
            network.edges.selectExpr("*", "true AS closed"), PAIR_COLUMNS, "left"
        )
        .groupBy("min_friends")
        .agg(F.expr("count(closed) / count(*) AS est_closed_share"))
    )
    return degree_bins.join(closure_rates, "min_friends", "left")
