"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected components in MapReduce and beyond" (2014). The edge count never grows,
and long chains converge in a logarithmic number of iterations in practice. Each iteration stays materialized
until the next completes, which truncates the lineage and limits recomputation after an executor failure.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from repomart.operators.joins import join_lookup
from repomart.sources.storage import Scratch, materialize

# Up to this many edges, even a node incident to every edge fits in a single task.
MAX_LOCAL_EDGES = 1_000_000


def connected_components(
    node_pairs: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Given pairs of distinct nodes, return each ``node`` with its ``component``, labeled by its minimum node."""
    with Scratch() as scratch:
        edges = scratch.materialize(node_pairs.toDF("node", "neighbour"))
        with_min_neighbor = (
            _min_neighbor_by_window
            if edges.count() <= max_local_edges
            else partial(_min_neighbor_by_join, scratch=scratch)
        )
        while True:
            symmetric_edges = edges.selectExpr(
                "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
            )
            edges_with_min = scratch.materialize(with_min_neighbor(symmetric_edges))
            scratch.keep_only(edges_with_min)
            # Converged once every component is a star: all nodes except the center have a single neighbor.
            if edges_with_min.filter("lowest < node AND neighbour <> lowest").isEmpty():
                nodes = edges_with_min.filter("neighbour = lowest")
                return materialize(
                    nodes.selectExpr("node", "least(node, lowest) AS component")
                )
            edges = _small_star(with_min_neighbor(_large_star(edges_with_min)))


def _large_star(edges_with_min: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    return edges_with_min.filter("neighbour > node").selectExpr(
        "neighbour AS node", "least(node, lowest) AS neighbour"
    )


def _small_star(edges_with_min: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    return edges_with_min.selectExpr(
        "IF(neighbour = lowest, node, neighbour) AS node", "lowest AS neighbour"
    )


def _min_neighbor_by_window(edges: DataFrame) -> DataFrame:
    """Deduplicate edges and add each node's minimum neighbor as ``lowest``, in a single shuffle."""
    return edges.withColumn(
        "lowest", F.min("neighbour").over(Window.partitionBy("node"))
    ).distinct()


def _min_neighbor_by_join(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Skew-safe variant of ``_min_neighbor_by_window``: pre-aggregate the minimum and join it back to the edges."""
    edges = scratch.materialize(edges.distinct())
    min_neighbors = edges.groupBy("node").agg(
        F.min("neighbour").alias("lowest"), count("*").alias("degree")
    )
    return join_lookup(
        edges, scratch.materialize(min_neighbors), ["node"], frequency="degree"
    ).drop("degree")
