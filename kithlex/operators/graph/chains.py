"""Contract or shortcut chains of degree-2 users, which otherwise cost one iteration per edge."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from kithlex.functions.ids import PAIR_COLUMNS
from kithlex.operators.friends.network import Network
from kithlex.operators.graph.components import label_components
from kithlex.storage.scratch import IterationOutput, materialize


def contract_chains(network: Network) -> tuple[Network, DataFrame]:
    """Contract each chain to a single representative user.

    Returns the contracted network and a mapping from each chain member's `user_id` to its
    representative (`stand_in`). A chain with both ends attached to the same user becomes two
    parallel edges. Isolated cycles are dropped from the network.
    """
    chain_edges = materialize(
        network.edges_with_degrees.where("degree_a = 2 AND degree_b = 2")
    )
    representatives = materialize(
        label_components(chain_edges).toDF("user_id", "stand_in")
    )
    edges = network.edges
    for endpoint in PAIR_COLUMNS:
        edges = network.hubs.join(
            edges, representatives.toDF(endpoint, f"for_{endpoint}"), [endpoint], "left"
        )
    edges = edges.selectExpr(
        *(
            f"coalesce(for_{endpoint}, {endpoint}) AS {endpoint}"
            for endpoint in PAIR_COLUMNS
        )
    )
    return Network(edges.where("user_a != user_b")), representatives


def iter_shortcut_routes(network: Network, arcs: DataFrame) -> Iterator[DataFrame]:
    """Yield cumulative route tables: the arcs, then chain shortcuts of 2, 4, 8, ... hops.

    A route goes from `user_id` to `friend_id` in `length` hops, with the last hop from `via_id`.
    """
    single_hop_routes = arcs.selectExpr(
        "*", "friend_id AS first", "user_id AS via_id", "1L AS length"
    )
    routes = IterationOutput(single_hop_routes)
    chain_users = network.degrees.where("n_friends = 2")
    longest_routes = network.hubs.join(
        routes.parts[0], chain_users, ["user_id"], "left_semi"
    )
    while True:
        yield routes.all_parts()
        extensions = longest_routes.selectExpr(
            "user_id AS friend_id", "struct(*) AS next"
        )
        longest_routes, _ = routes.add(
            network.hubs.join(longest_routes, extensions, ["friend_id"])
            .where("next.first != via_id")
            .selectExpr(
                "user_id",
                "next.friend_id",
                "first",
                "next.via_id",
                "2 * length AS length",
            )
            .where(f"length < {network.n_users}")
        )
