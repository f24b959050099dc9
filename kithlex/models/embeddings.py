"""User embeddings from the friendship adjacency matrix, and nearest-neighbour recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlex.models.neighbours import find_nearest_non_friends
from kithlex.operators.friends import DEFAULT_TOP_K
from kithlex.operators.friends.network import Network
from kithlex.operators.skew import spread
from kithlex.settings import task_count
from kithlex.storage.scratch import materialize

# Stored embeddings are compact. Ranking all non-friends by similarity needs more dimensions.
DIMENSIONS = 32
RANKING_DIMENSIONS = 64

SMOOTHING_STEPS = 4

# Approximate maximum number of users aggregated per task.
_USERS_PER_TASK = 200_000

_UNIT_VECTOR_SQL = """aggregate(
    vector, 0D, (total, x) -> total + x * x, total -> transform(vector, x -> float(x / sqrt(total)))
)"""


def embed(network: Network, dimensions: int = DIMENSIONS) -> DataFrame:
    """Return `user_id`, `n_friends` and `embedding`, a unit vector close to those of friends.

    This is a randomized low-rank factorization: random vectors are repeatedly multiplied by the
    adjacency matrix, after which the dot product of two users estimates their neighbourhood
    overlap. Vectors are down-weighted by degree so that hubs do not collapse all embeddings to
    one point. A user's own vector has double weight, which separates users with identical
    neighbourhoods.
    """
    # Initial vectors are derived from the ids, so they are generated after the shuffle.
    random_vector_sql = f"transform(sequence(1, {dimensions}), axis -> signum(xxhash64(sender_id, axis)))"
    vectors = network.degrees.selectExpr("*", "user_id AS sender_id")
    for step in range(SMOOTHING_STEPS):
        vectors = _smooth_embeddings(
            network, vectors, "embedding" if step else random_vector_sql, dimensions
        )
    return vectors


def _smooth_embeddings(
    network: Network, senders: DataFrame, embedding_sql: str, dimensions: int
) -> DataFrame:
    """Multiply the senders' vectors, given by `embedding_sql`, by the adjacency matrix once.

    A user's friends rarely share a partition, so map-side aggregation would produce as many rows
    as there are vectors, each twice as wide. Vectors are therefore summed after the shuffle, with
    hub keys salted and aggregated in two stages.
    """
    messages = network.send(senders)
    group_keys = ["user_id"]
    if network.hubs:
        salt = F.pmod(F.hash(*messages.columns), F.lit(task_count(network.spark)))
        messages = messages.withColumn(
            "part", F.when(network.hubs.holds(group_keys), salt)
        )
        group_keys = [*group_keys, "part"]
    axis_columns = [f"axis_{axis}" for axis in range(dimensions)]
    sums = (
        F.expr(f"sum(weight * embedding[{axis}]) AS {name}")
        for axis, name in enumerate(axis_columns)
    )
    totals = (
        spread(messages, *group_keys, at_least=network.n_users // _USERS_PER_TASK)
        .selectExpr(
            *group_keys,
            "if(own, 2, 1) / sqrt(n_friends) AS weight",
            f"{embedding_sql} AS embedding",
        )
        .groupBy(group_keys)
        .agg(F.count("*").alias("n"), *sums)
    )
    if network.hubs:
        totals = totals.groupBy("user_id").agg(
            *(F.sum(name).alias(name) for name in ("n", *axis_columns))
        )
    return totals.select(
        "user_id", "n", F.array(axis_columns).alias("vector")
    ).selectExpr("user_id", "n - 1 AS n_friends", f"{_UNIT_VECTOR_SQL} AS embedding")


def recommend_by_latent_factors(network: Network, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return `user_id`, `rec_rank`, `candidate_id` and cosine `score` for the nearest non-friends.

    The search uses only the embeddings, so it also finds users with no mutual friends.
    """
    return find_nearest_non_friends(
        network, materialize(embed(network, RANKING_DIMENSIONS)), k
    )
