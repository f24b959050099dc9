"""Find user pairs with multiple mutual friends, using prefix filtering to avoid joins on hubs.

Each user's friends are sorted by ascending degree. Two users with multiple mutual friends must
share one in the prefixes of their lists, so the suffixes, which contain the hubs, can be
skipped during candidate generation.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithlex.functions.ids import PAIR_COLUMNS
from kithlex.operators.friends.network import Network
from kithlex.operators.ranking import add_running_totals
from kithlex.operators.skew import spread
from kithlex.settings import SHORT_LIST_SIZE
from kithlex.storage.scratch import materialize

# Floating-point tolerance for thresholds computed as products of fractions.
_EPSILON = 1e-9

# Target number of input arcs per task when aggregating mutual-friend matches.
_ARCS_PER_TASK = 200_000


def _rank_friends(network: Network) -> DataFrame:
    """Rank each user's friends by ascending degree, then id.

    Returns `user_id`, `degree`, and the friend's `via_id`, `via_degree` and rank (`place`).
    """
    arcs = network.edges_with_degrees.selectExpr(
        "stack(2, user_a, degree_a, user_b, degree_b, user_b, degree_b, user_a, degree_a)"
        " AS (user_id, degree, via_id, via_degree)"
    )
    sort_keys = ["via_degree", "via_id"]
    is_hub = network.hubs.holds(["user_id"])
    rank = (
        F.row_number()
        .over(Window.partitionBy("user_id").orderBy(*sort_keys))
        .cast("long")
    )
    ranked_arcs = arcs.where(~is_hub).withColumn("place", rank)
    if network.hubs:
        ranked_hub_arcs = add_running_totals(
            arcs.where(is_hub), ["user_id"], sort_keys, place="1"
        )
        ranked_arcs = ranked_arcs.unionByName(ranked_hub_arcs)
    return materialize(ranked_arcs)


def _join_on_mutual_friend(
    left: DataFrame, right: DataFrame, passthrough_column: str = "place"
) -> DataFrame:
    """Join two subsets of `_rank_friends` output on the friend, with suffixes `_a` and `_b`.

    The join is salted: a high-degree friend's left rows are split into chunks, and the matching
    right rows are replicated to every chunk, so `right` should be the smaller input. Each side
    keeps its user id, degree and `passthrough_column`.
    """
    friend_columns = ["via_id", "via_degree"]
    n_chunks = f"int(ceil(via_degree / {SHORT_LIST_SIZE.get(left.sparkSession)}))"
    left = left.selectExpr(
        *friend_columns,
        "user_id AS user_a",
        "degree AS degree_a",
        f"{passthrough_column} AS {passthrough_column}_a",
        f"pmod(hash(user_id), {n_chunks}) AS chunk",
    )
    right = right.selectExpr(
        *friend_columns,
        "user_id AS user_b",
        "degree AS degree_b",
        f"{passthrough_column} AS {passthrough_column}_b",
        f"explode(sequence(0, {n_chunks} - 1)) AS chunk",
    )
    join_keys = [*friend_columns, "chunk"]
    return spread(left, *join_keys).join(
        spread(right, *join_keys).hint("merge"), join_keys
    )


def find_candidate_pairs(network: Network) -> DataFrame:
    """Return pairs of users who are not friends and have at least two mutual friends.

    In addition to `mutual_count`, `degree_a` and `degree_b`, each pair has three measures of how
    selective its mutual friends are, where d is a mutual friend's degree:
    `adamic_adar` sums 1 / ln(d), `resource_share` sums 1 / d, and `smallest_list` is the minimum d.
    """
    ranked_friends = _rank_friends(network)
    last_friends = ranked_friends.where("place = degree").selectExpr(
        "user_id", "struct(via_degree, via_id) last"
    )
    prefixes = network.hubs.join(
        ranked_friends.where("place < degree"), last_friends, ["user_id"]
    )
    # The prefix join can miss one mutual friend: the lower-degree of the two users' last friends.
    # Look it up among the other user's friends, so the aggregation and lookup share one shuffle.
    lookup_keys = ["user_id", "via_id"]
    prefix_matches = (
        _join_on_mutual_friend(prefixes, prefixes, "last")
        .where("last_a > last_b OR (last_a = last_b AND user_a < user_b)")
        .where("user_a != last_b.via_id")
        .select(
            "user_a", "last_b.via_id", "user_b", "degree_a", "degree_b", "via_degree"
        )
        .toDF(*lookup_keys, "other_id", "own_degree", "other_degree", "d")
    )
    pairs = (
        spread(prefix_matches, *lookup_keys, at_least=network.n_arcs // _ARCS_PER_TASK)
        .groupBy(*lookup_keys, "other_id", "own_degree", "other_degree")
        .agg(
            F.expr("count(*) AS mutual_count"),
            F.expr("sum(1 / ln(d)) AS adamic_adar"),
            F.expr("sum(1 / d) AS resource_share"),
            F.expr("min(d) AS smallest_list"),
        )
        .join(
            ranked_friends.select(*lookup_keys, "via_degree").hint("shuffle_hash"),
            lookup_keys,
            "left",
        )
        .where("mutual_count > 1 OR via_degree IS NOT NULL")
    )
    return pairs.selectExpr(
        "least(user_id, other_id) AS user_a",
        "greatest(user_id, other_id) AS user_b",
        "if(user_id < other_id, own_degree, other_degree) AS degree_a",
        "if(user_id < other_id, other_degree, own_degree) AS degree_b",
        "mutual_count + nvl2(via_degree, 1, 0) AS mutual_count",
        "adamic_adar + nvl(1 / ln(via_degree), 0) AS adamic_adar",
        "resource_share + nvl(1 / via_degree, 0) AS resource_share",
        "smallest_list",
    ).join(network.edges, PAIR_COLUMNS, "left_anti")


def find_similar_users(
    network: Network, threshold: float = 0.5, min_friends: int = 5
) -> DataFrame:
    """Return `user_a`, `user_b` and `similarity` for pairs at or above `threshold`.

    Similarity is the Jaccard index of the two friend sets. Prefix lengths are derived from the
    threshold, so no qualifying pair is missed. Candidate pairs are then verified against their
    full friend sets.
    """
    ranked_friends = _rank_friends(network).where(f"degree >= {min_friends}")
    # Minimum fractions of the larger and smaller friend sets that must overlap.
    min_overlap_larger = threshold - _EPSILON
    min_overlap_smaller = 2 * threshold / (1 + threshold) - _EPSILON
    candidate_pairs = (
        _join_on_mutual_friend(
            ranked_friends.where(
                f"degree - place + 1 >= {min_overlap_larger}D * degree"
            ),
            ranked_friends.where(
                f"degree - place + 1 >= {min_overlap_smaller}D * degree"
            ),
        )
        .where("degree_b < degree_a OR (degree_b = degree_a AND user_b < user_a)")
        .where(f"degree_b >= {min_overlap_larger}D * degree_a")
        .groupBy(*PAIR_COLUMNS, "degree_a", "degree_b")
        .agg(
            F.expr(
                "count(*) + min(least(degree_a - place_a, degree_b - place_b)) AS at_most"
            )
        )
        .where(f"2 * at_most >= {min_overlap_smaller}D * (degree_a + degree_b)")
        .selectExpr(
            "user_b AS user_id", "user_a AS other_id", "degree_a + degree_b AS degrees"
        )
    )
    other_user_arcs = network.arcs.toDF("other_id", "friend_id")
    return (
        network.arcs_of(materialize(candidate_pairs))
        .join(other_user_arcs, other_user_arcs.columns, "left_semi")
        .groupBy("user_id", "other_id", "degrees")
        .agg(F.expr("count(*) AS mutual_count"))
        .selectExpr(
            "least(user_id, other_id) AS user_a",
            "greatest(user_id, other_id) AS user_b",
            "mutual_count / (degrees - mutual_count) AS similarity",
        )
        .where(f"similarity >= {threshold}D")
    )
