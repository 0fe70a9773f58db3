"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch.llm.groups import with_group_minimum
from weirwatch.session import cut_lineage


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each node in a (node, other) edge list to ``root``, the smallest node in its component.

    Roots have no row of their own. The edge count never increases, the number of iterations grows
    with the logarithm of the component size, and each iteration is checkpointed.
    """
    oriented_edges = input_edges.filter("node != other").select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    edges = cut_lineage(oriented_edges.distinct())
    while not _is_star_forest(edges):
        edges = cut_lineage(_small_star(_large_star(edges)).distinct())
    return edges.withColumnRenamed("other", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges.select(F.inline(F.array(F.struct("node", "other"), reverse_edge)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = with_group_minimum(
        _symmetrize_edges(edges), "node", "other", "smallest"
    )
    return edges_with_min.filter("other > node").select(
        F.col("other").alias("node"), F.least("node", "smallest").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges_with_min = with_group_minimum(edges, "node", "other", "smallest")
    source = F.when(F.col("other") == F.col("smallest"), F.col("node")).otherwise(
        F.col("other")
    )
    return edges_with_min.select(source.alias("node"), F.col("smallest").alias("other"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    degrees = edges_by_node.agg(
        F.count("*").alias("degree"), F.min("other").alias("smallest")
    )
    return degrees.filter("degree > 1 and smallest < node").count() == 0
