"""Connected components by randomized contraction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlex.functions.ids import PAIR_COLUMNS, explode_both_directions, ordered_pair
from kithlex.operators.friends.network import Network
from kithlex.operators.skew import HotKeys, skew_join
from kithlex.settings import HOT_KEY_ROWS
from kithlex.storage.scratch import (
    IterationState,
    materialize,
    materialize_with_metrics,
)


def label_components(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each `node` with a `label` that identifies its connected component.

    `edges` has `user_a` and `user_b` and is scanned twice. Each combination of `scope` values is
    a separate graph. Every iteration merges each node into the node with the lowest hash among
    itself and its neighbors. This shrinks a chain to about 60% of its size, and denser graphs much
    further, so the iteration count is logarithmic in the length of the longest chain.
    """
    node_key = [*scope, "node"]
    parent_key = [*scope, "parent"]
    hot_key_threshold = HOT_KEY_ROWS.get(edges.sparkSession)
    levels: list[tuple[DataFrame, HotKeys]] = []
    state = IterationState()
    while True:
        parents, metrics = materialize_with_metrics(
            _choose_parents(edges, scope), most=F.max("degree")
        )
        hot_keys = HotKeys()
        if (metrics["most"] or 0) > hot_key_threshold:
            hot_keys = HotKeys.find(parents, node_key, load="degree")
        parents = parents.drop("degree")
        levels.append((parents, hot_keys))
        edges, metrics = state.advance(
            _contract_edges(edges, scope, parents, hot_keys), left=F.count("*")
        )
        if not metrics["left"]:
            break

    labels = levels.pop()[0].withColumnRenamed("parent", "label")
    for parents, hot_keys in reversed(levels):
        joined = hot_keys.join(
            parents, labels.toDF(*parent_key, "label"), parent_key, "left"
        )
        labels = joined.selectExpr(*node_key, "coalesce(label, parent) AS label")
    return labels


def _choose_parents(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    return (
        edges.select(
            *scope, explode_both_directions(*PAIR_COLUMNS, names=("node", "other"))
        )
        .groupBy(*scope, "node")
        .agg(
            F.expr("min_by(other, xxhash64(other)) AS first"),
            F.expr("count(*) AS degree"),
        )
        .selectExpr(
            *scope,
            "node",
            "if(xxhash64(first) < xxhash64(node), first, node) AS parent",
            "degree",
        )
    )


def _contract_edges(
    edges: DataFrame, scope: Sequence[str], parents: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    for endpoint in PAIR_COLUMNS:
        edges = hot_keys.join(
            edges,
            parents.toDF(*scope, endpoint, f"parent_of_{endpoint}"),
            [*scope, endpoint],
        )
    return (
        edges.where("parent_of_user_a != parent_of_user_b")
        .select(*scope, *ordered_pair("parent_of_user_a", "parent_of_user_b"))
        .distinct()
    )


def find_connected_components(network: Network) -> DataFrame:
    """Return `user_id`, `component_id` (the component's smallest user id) and `component_size`."""
    labels = materialize(label_components(network.edges).toDF("user_id", "label"))
    components = labels.groupBy("label").agg(
        F.min("user_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return skew_join(labels, components, ["label"]).drop("label")
