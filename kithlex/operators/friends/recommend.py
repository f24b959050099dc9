"""Friend recommendation algorithms for a `Network`.

A user's candidates are the other users who share a friend with them and are not their friend.
Each recommender returns `user_id`, a 1-based `rec_rank`, `candidate_id` and its own scores. Ties
are broken by ascending id, and short lists are not padded unless documented otherwise.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlex.functions.ids import explode_both_directions
from kithlex.operators.friends import DEFAULT_TOP_K
from kithlex.operators.friends.network import (
    Network,
    build_lists_from_arcs,
    unit_weight,
)
from kithlex.operators.friends.results import Users, resolve_user_ids
from kithlex.operators.partners import best_partners, partner_counts
from kithlex.operators.ranking import (
    concat_sorted_ids,
    concat_sorted_ids_parallel,
    join_top_members,
    add_running_totals,
    top_k,
)
from kithlex.settings import HOT_KEY_ROWS, SHORT_LIST_SIZE
from kithlex.storage.scratch import materialize, materialize_with_metrics

# By default, `rank_excluding_hubs` ignores mutual friends whose degree exceeds this.
HUB_DEGREE_THRESHOLD = 200


def _rename_ranked_columns(ranked: DataFrame, score_column: str) -> DataFrame:
    return ranked.toDF("user_id", "rec_rank", "candidate_id", score_column)


def rank_by_mutual_friends(
    network: Network,
    k: int = DEFAULT_TOP_K,
    *,
    users: Users | None = None,
    unwanted: DataFrame | None = None,
) -> DataFrame:
    """Rank candidates by `mutual_count`, counting all mutual friends, including hubs.

    Args:
        users: users to generate recommendations for; defaults to all users.
        unwanted: pairs whose `friend_id` must not be recommended to `user_id`.
    """
    friend_lists = network.friend_lists()
    if unwanted is not None:
        excluded_pairs = unwanted.select("user_id", "friend_id").dropna().distinct()
        friend_lists = friend_lists.barring(
            excluded_pairs.selectExpr(
                "user_id AS member", "array(friend_id) AS partners"
            )
        )
    target_users = (
        None if users is None else resolve_user_ids(network.spark, users).toDF("member")
    )
    return _rename_ranked_columns(
        best_partners(friend_lists, k, only=target_users), "mutual_count"
    )


def rank_excluding_hubs(
    network: Network,
    k: int = DEFAULT_TOP_K,
    degree_threshold: int = HUB_DEGREE_THRESHOLD,
) -> DataFrame:
    """Rank candidates by `est_mutual`, counting mutual friends of degree <= `degree_threshold`.

    A shared hub is a weak signal, so ignoring hubs gives a cheaper estimate that loses little.
    """
    friend_lists = replace(network.friend_lists(short_size=degree_threshold), long=None)
    return _rename_ranked_columns(best_partners(friend_lists, k), "est_mutual")


def rank_by_adamic_adar(network: Network, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Rank candidates by Adamic-Adar `score`, the sum of 1 / ln(degree) over mutual friends.

    Scores are compared at nine decimal places so that summation order cannot change a rank.
    """
    friend_lists = network.friend_lists(weight=lambda n_friends: 1 / F.log(n_friends))
    sort_keys = [F.expr("rint(strength * 1e9)").desc(), "partner"]
    return _rename_ranked_columns(
        best_partners(friend_lists, k, order=sort_keys), "score"
    )


def rank_by_jaccard(network: Network, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Rank candidates by Jaccard `score`: `mutual_count` over the size of the friend sets' union.

    Each user id is packed into a struct with its degree. This avoids a degree join for every
    pair, and sorts candidate pools so that the best score comes first for equal mutual counts.
    """
    edges = network.edges_with_degrees.selectExpr(
        "struct(degree_a AS n_friends, user_a AS id) AS a",
        "struct(degree_b AS n_friends, user_b AS id) AS b",
    )
    arcs = materialize(edges).select(
        explode_both_directions("a", "b", names=("user_id", "friend_id"))
    )
    degree_threshold = SHORT_LIST_SIZE.get(network.spark)
    low_degree_arcs = arcs.where(f"user_id.n_friends <= {degree_threshold}")
    high_degree_arcs = None
    if network.max_degree > degree_threshold:
        high_degree_arcs = arcs.selectExpr(
            "*", "user_id.id AS list_id", "user_id.n_friends AS n_friends"
        )
        high_degree_arcs = high_degree_arcs.where(f"n_friends > {degree_threshold}")
    friend_lists = build_lists_from_arcs(
        low_degree_arcs, high_degree_arcs, unit_weight, max_load=network.n_arcs
    )
    score_expr = "strength / (member.n_friends + partner.n_friends - strength)"
    return best_partners(
        friend_lists, k, order=[F.expr(score_expr).desc(), "partner.id"]
    ).selectExpr(
        "member.id AS user_id",
        "rank AS rec_rank",
        "partner.id AS candidate_id",
        "strength AS mutual_count",
        f"{score_expr} AS score",
    )


def rank_with_popularity_fallback(
    network: Network, new_users: Users, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Run `rank_by_mutual_friends` and pad short lists with the most popular users.

    `new_users` get recommendations even without friends. Fallback rows have a `mutual_count` of 0.
    """
    recommendations = materialize(rank_by_mutual_friends(network, k))
    recommended_ids = recommendations.groupBy("user_id").agg(
        F.collect_list("candidate_id").alias("listed")
    )
    # Only the user and their friends are ineligible, so the top k + 1 + n_friends users suffice.
    users_to_pad = (
        network.degrees.join(
            resolve_user_ids(network.spark, new_users), "user_id", "full"
        )
        .join(recommended_ids, "user_id", "left")
        .selectExpr(
            "user_id",
            "coalesce(listed, array()) AS listed",
            f"{k + 1} + coalesce(n_friends, 0) AS depth",
        )
        .where(f"size(listed) < {k}")
    )
    popularity_ranks = add_running_totals(
        network.degrees, [], [F.desc("n_friends"), "user_id"], place="1"
    )
    eligible_candidates = (
        join_top_members(
            materialize(users_to_pad),
            popularity_ranks.selectExpr("user_id AS member", "place"),
            [],
        )
        .selectExpr(
            "user_id", "listed", "page", "posexplode(head) AS (position, friend_id)"
        )
        .where("friend_id != user_id AND NOT array_contains(listed, friend_id)")
        .join(network.arcs, ["user_id", "friend_id"], "left_anti")
    )
    fallbacks = top_k(
        eligible_candidates, ["user_id"], ["page", "position"], k, "turn"
    ).selectExpr(
        "user_id",
        "size(listed) + turn AS rec_rank",
        "friend_id AS candidate_id",
        "0L AS mutual_count",
    )
    return recommendations.unionByName(fallbacks.where(f"rec_rank <= {k}"))


def explain_recommendations(
    network: Network, users: Users, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Run `rank_by_mutual_friends` for `users` and list all `mutual_friends` by ascending id."""
    recommendations, metrics = materialize_with_metrics(
        rank_by_mutual_friends(network, k, users=users), most=F.max("mutual_count")
    )
    candidate_arcs = network.arcs.toDF("candidate_id", "friend_id")
    mutual_friends = network.arcs_of(recommendations).join(
        candidate_arcs, candidate_arcs.columns, "left_semi"
    )
    hot_key_threshold = HOT_KEY_ROWS.get(network.spark)
    explanations = (
        mutual_friends.where(f"mutual_count <= {hot_key_threshold}")
        .groupBy(recommendations.columns)
        .agg(concat_sorted_ids("friend_id").alias("mutual_friends"))
    )
    if (metrics["most"] or 0) <= hot_key_threshold:
        return explanations
    skewed_rows = mutual_friends.where(f"mutual_count > {hot_key_threshold}")
    return explanations.unionByName(
        concat_sorted_ids_parallel(
            skewed_rows, recommendations.columns, "friend_id", "mutual_friends"
        )
    )


def count_candidates(network: Network) -> DataFrame:
    """Return `user_id`, `n_friends` and the exact `n_candidates` for each user with a friend."""
    counts = partner_counts(network.friend_lists()).toDF("user_id", "n_candidates")
    return network.degrees.join(counts, "user_id", "left").fillna(0, ["n_candidates"])
