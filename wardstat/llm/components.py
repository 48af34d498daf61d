"""Connected components of an edge list, computed on Spark or locally within one task."""

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wardstat.llm.workspace import Workspace


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each non-root ``key`` with its ``root``, the smallest key in its connected component.

    ``edges`` has ``key`` and a smaller ``parent``. Each iteration hooks a key's other parents to its
    smallest one and then shortcuts to the grandparent (after Liu and Tarjan, 2019), so even a long chain
    converges in few iterations. Rows are only grouped by the child, so a high-degree root does not skew
    the aggregation, and Spark can split the skewed join on it.
    """
    while True:
        min_parents = workspace.step(
            edges.groupBy("key").agg(F.min("parent").alias("lowest"))
        )
        new_edges = (
            edges.join(min_parents, "key")
            .filter("parent != lowest")
            .select("parent", "lowest")
            .distinct()
        )
        updated_edges = min_parents.selectExpr(
            "key", "lowest AS parent", "false AS moved"
        ).union(
            new_edges.selectExpr("parent AS key", "lowest AS parent", "true AS moved")
        )
        observation = Observation()
        edges = workspace.step(
            updated_edges.join(
                min_parents.toDF("parent", "grandparent"), "parent", "left"
            )
            .observe(
                observation,
                F.expr("count_if(moved OR grandparent IS NOT NULL) AS changes"),
            )
            .selectExpr("key", "coalesce(grandparent, parent) AS parent")
        )
        if not observation.get["changes"]:
            return edges.withColumnRenamed("parent", "root")


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the connected component of each node in ``range(n_nodes)``."""
    root = np.arange(n_nodes)
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != (grandparent := root[root])).any():
            root = grandparent
    return root
