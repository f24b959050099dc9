"""Compute connected components using per-task union-find and recursive graph contraction."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlex.llm.tasks import map_groups, materialize
from kithlex.operators.skew import skew_join

EDGES_PER_TASK = 1 << 20


def component_labels(edges: DataFrame, n_edges: int) -> DataFrame:
    """Return each `node` with its `label`, the minimum node ID in its connected component.

    Edges (`node`, `root`) are partitioned by their larger endpoint, and each task finds the minimum
    node of each local component. Only nodes with conflicting roots across tasks produce edges for
    the next level. Node IDs should be randomly ordered so that the levels shrink geometrically.
    """
    n_groups = n_edges // EDGES_PER_TASK + 1
    group = F.pmod(F.xxhash64(F.greatest("node", "root")), F.lit(n_groups)).alias(
        "group"
    )
    grouped_edges = edges.where("node != root").select("node", "root", group)
    local_roots, _ = materialize(
        map_groups(grouped_edges, "group", _find_local_roots, "node long, root long")
    )
    if n_groups == 1:
        return local_roots.toDF("node", "label")
    parents, _ = materialize(
        local_roots.groupBy("node").agg(F.min("root").alias("parent"))
    )
    conflicts = (
        local_roots.join(parents, "node")
        .where("root != parent")
        .select("root", "parent")
    )
    contracted_edges, metrics = materialize(
        conflicts.distinct().toDF("node", "root"), n=F.count("*")
    )
    parent_labels = component_labels(contracted_edges, metrics["n"]).toDF(
        "parent", "label"
    )
    labelled = skew_join(parents, parent_labels, ["parent"], "left")
    return materialize(
        labelled.select("node", F.coalesce("label", "parent").alias("label"))
    )[0]


def _find_local_roots(edges: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique([edges["node"], edges["root"]], return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.table({"node": nodes, "root": nodes[roots]})
