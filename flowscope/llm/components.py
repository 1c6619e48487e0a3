"""Connected components for graphs of any size, including those with high-degree nodes.

Edges point from the larger node (child) to the smaller (parent). Each iteration redirects edges
to the grandparent and merges them locally within each task. Edges are always partitioned by child,
and a merge leaves one edge per child, so high-degree nodes do not cause partition skew.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from flowscope.llm.batches import Batches, rebatch_by_key
from flowscope.llm.skew import skew_aware_left_join
from flowscope.llm.storage import store


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node and ``first_id`` in its connected component.

    ``nodes`` must be materialized, with one row per node. ``edges`` has two node columns in either
    order and may contain duplicates. The materialized result adds ``root`` and ``component_id``.
    """
    with_roots = nodes.join(_find_roots(edges), "node", "left")
    with_roots = store(with_roots.withColumn("root", coalesce("root", "node")))
    components = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id"), count("*").alias("n_nodes")
    )
    labelled = skew_aware_left_join(
        with_roots, store(components.filter("n_nodes > 1")), "root", "n_nodes"
    )
    component_id = coalesce("component_id", "first_id").alias("component_id")
    return store(labelled.select(*nodes.columns, "root", component_id))


def compute_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce in-memory edges to one from each non-root node to its component's minimum node."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
    is_child = parent != np.arange(len(nodes))
    return nodes[is_child], nodes[parent[is_child]]


def _find_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its component."""
    edges = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS child", "least(a, b) AS parent"
    )
    while True:
        by_child = edges.repartition("child").sortWithinPartitions("child")
        edges = store(by_child.mapInArrow(_merge_edges, "child long, parent long"))
        unconverged = store(_find_unconverged_nodes(edges))
        if unconverged.isEmpty():
            return edges.toDF("node", "root")
        edges = skew_aware_left_join(edges, unconverged, "parent", "n_children")
        edges = edges.select("child", coalesce("grandparent", "parent").alias("parent"))


def _merge_edges(batches: Batches) -> Batches:
    for edges in rebatch_by_key(batches, "child"):
        child, parent = compute_star_edges(
            edges["child"].to_numpy(), edges["parent"].to_numpy()
        )
        yield pa.record_batch({"child": child, "parent": parent})


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that have multiple parents, or both a parent and children."""
    as_child = edges.selectExpr(
        "child AS parent", "parent AS grandparent", "0 AS n_children"
    )
    as_parent = edges.selectExpr("parent", "NULL AS grandparent", "1 AS n_children")
    return (
        as_child.unionByName(as_parent)
        .groupBy("parent")
        .agg(
            F.min("grandparent").alias("grandparent"),
            count("grandparent").alias("n_parents"),
            F.sum("n_children").alias("n_children"),
        )
        .filter("n_parents > 1 OR (n_parents = 1 AND n_children > 0)")
    )
