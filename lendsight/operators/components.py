"""Distributed union-find (connected components) using DataFrame operations.

A forest is a DataFrame of ``node`` and ``root`` with no rows for the roots themselves.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendsight.session import pinned


def union_find(input_edges: DataFrame) -> DataFrame:
    """Return a forest that maps each node to the smallest node in its connected component.

    ``input_edges`` has the columns ``node`` and ``other``, of the same orderable type, and is read
    more than once. Self-loops, duplicate edges and edges with a null endpoint have no effect.

    Each iteration attaches every root to its smallest neighbour, compresses all paths and contracts
    the edges. The number of roots at least halves every two iterations. No step collects a whole
    component in one task: minima are partially aggregated before the shuffle, and adaptive query
    execution splits joins that are skewed on a large component's root.
    """
    edges = _orient_edges(input_edges)
    forest = edges.withColumnRenamed("other", "root").limit(0)
    while True:
        root_updates = _compress_paths(
            pinned(edges.groupBy("node").agg(F.min("other").alias("root")))
        )
        forest = with_component_root(
            forest, root_updates, "root", into="root"
        ).unionByName(root_updates)
        contracted = with_component_root(
            with_component_root(edges, root_updates, "node", into="node"),
            root_updates,
            "other",
            into="other",
        )
        edges = pinned(_orient_edges(contracted))
        if edges.isEmpty():
            return pinned(forest)


def with_component_root(
    df: DataFrame, forest: DataFrame, node_col: str = "node", into: str = "root"
) -> DataFrame:
    """Look up the component root of ``node_col`` and store it in the column named by ``into``."""
    roots = forest.select(F.col("node").alias("_node"), F.col("root").alias("_root"))
    joined = df.join(roots, F.col(node_col) == F.col("_node"), "left")
    return joined.withColumn(into, F.coalesce("_root", node_col)).drop("_node", "_root")


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("node") != F.col("other")).select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Apply pointer jumping until every node points directly to a root."""
    while True:
        grandparents = pinned(
            with_component_root(
                forest.withColumnRenamed("root", "parent"), forest, "parent"
            )
        )
        forest = grandparents.select("node", "root")
        if grandparents.filter(F.col("root") != F.col("parent")).isEmpty():
            return forest
