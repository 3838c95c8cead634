"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketline.llm.frames import materialize
from basketline.operators.skew import skew_aware_join


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``input_edges`` has the columns ``node`` and ``other``. Nodes that are their own root are
    omitted. Large-star and small-star steps alternate until the graph is a star forest (Kiveris et
    al., 2014), which takes a roughly logarithmic number of steps and never increases the edge
    count. Neighbourhoods are only aggregated, never collected, and the edges of high-degree nodes
    are salted in joins.
    """
    larger_node = F.greatest("node", "other")
    smaller_node = F.least("node", "other")
    edges = input_edges.select(larger_node.alias("node"), smaller_node.alias("root"))
    while True:
        edges = materialize(
            edges.filter(F.col("node") != F.col("root")).distinct(), "edges"
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges), "edges"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree one."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("degree")
    )
    return degrees.filter("side = 0 AND degree > 1").count() == 0


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour."""
    min_roots = materialize(
        _min_root_per_node(edges).withColumnRenamed("node", "root"), "lowest-neighbours"
    )
    joined = skew_aware_join(edges, min_roots, ["root"], spread_by=["node"], how="left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    relinked_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    min_roots = materialize(_min_root_per_node(edges), "lowest-neighbours")
    joined = skew_aware_join(edges, min_roots, ["node"], spread_by=["root"])
    return joined.select(relinked_node.alias("node"), F.col("lowest").alias("root"))
