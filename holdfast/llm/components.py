"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from holdfast.llm.tasks import Materializer, aggregate_by_key


def connected_components(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Map each node to the minimum node of its component, given edges from a ``node`` to a smaller ``parent``.

    The minimum nodes themselves get no row. Neighbours are only aggregated and joined, never collected, so
    component size is not limited. ``materializer`` stores the edges after each iteration to truncate the lineage.
    """
    while True:
        edges = materializer(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            return edges


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute connected components in memory. Tasks use this to emit at most one edge per node."""
    node_ids, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(node_ids))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    has_parent = parent != np.arange(len(node_ids))
    return node_ids[has_parent], node_ids[parent[has_parent]]


def _min_parents(edges: DataFrame) -> DataFrame:
    return aggregate_by_key(edges, "node", least=F.min("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return edges.join(grandparents, "parent", "left").select(
        "node", coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    relinked_node = when(col("parent") == col("least"), col("node")).otherwise(
        col("parent")
    )
    joined = edges.join(_min_parents(edges), "node")
    return joined.select(
        relinked_node.alias("node"), col("least").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: no node has multiple parents, or both a parent and a child."""
    endpoints = array(
        struct(col("node").alias("name"), lit(1).alias("parents")),
        struct(col("parent").alias("name"), lit(0).alias("parents")),
    )
    nodes = edges.select(inline(endpoints)).groupBy("name")
    return (
        nodes.agg(((F.sum("parents") > 0) & (count("*") > 1)).alias("unsettled"))
        .filter("unsettled")
        .count()
        == 0
    )
