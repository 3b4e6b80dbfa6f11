"""Distributed connected components for graphs that don't fit on one machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.llm.lanes import Lanes
from voltlake.llm.runtime import materialize_as_table


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest id in its component.
    Root nodes have no row of their own.

    Each iteration points every node at its smallest neighbour and moves all edges one step along
    those pointers (Liu and Tarjan, 2019). Path lengths halve and the edge count never grows.
    Partial aggregation and salted joins handle the skew from high-degree nodes.
    """
    edges = materialize_as_table(
        _canonicalise_edges(edge_list, *map(F.col, edge_list.columns))
    )
    while not _is_star_forest(edges):
        nodes = edges.groupBy("node").agg(
            F.min("root").alias("best"), F.count("*").alias("count")
        )
        nodes = materialize_as_table(nodes)
        parents = nodes.select("node", "best")
        joined = Lanes.plan(nodes, "node", "root").join(
            _with_next_ancestor(edges, parents), parents
        )
        new_src = F.when(F.col("root") == F.col("best"), F.col("node")).otherwise(
            F.col("best")
        )
        edges = materialize_as_table(
            _canonicalise_edges(joined, new_src, F.col("above"))
        )
    return edges


def merge_components(components: DataFrame, merges: DataFrame) -> DataFrame:
    """Merge components using ``merges``, a component mapping over their roots or isolated nodes."""
    remapped = _with_next_ancestor(components, merges)
    return merges.union(remapped.select("node", "above"))


def _with_next_ancestor(edges: DataFrame, steps: DataFrame) -> DataFrame:
    """Add ``above``: the parent of each edge's root in ``steps``, defaulting to the root itself."""
    salting_plan = Lanes.plan(edges.groupBy("root").count(), "root", "node")
    joined = salting_plan.join(edges, steps.toDF("root", "above"), "left")
    return joined.withColumn("above", F.coalesce("above", "root"))


def _canonicalise_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    return edges.where(src != dst).select(*endpoints).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller id has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "id"))
    nodes = endpoints.groupBy("id").agg(
        F.min("side").alias("side"), F.count("*").alias("links")
    )
    return nodes.where("side = 0 AND links > 1").count() == 0
