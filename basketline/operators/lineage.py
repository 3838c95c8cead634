"""Series lineage: connected components of series names linked by shared source codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketline.operators.skew import skew_aware_join
from basketline.schemas import SOURCE_SERIES_KEY
from basketline.session import checkpoint


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``least``, the minimum of each edge's ``node`` and all its neighbours in ``other``."""
    min_neighbours = edges.groupBy("node").agg(
        F.least("node", F.min("other")).alias("least")
    )
    return skew_aware_join(edges, min_neighbours, ["node"], spread_by=["other"])


def _distinct_edges(df: DataFrame, src: Column | str, dst: str) -> DataFrame:
    edges = df.select(src, dst).toDF("node", "other")
    return edges.filter(F.col("node") != F.col("other")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "other")).alias("side", "name")
    )
    degrees = endpoints.groupBy("name").agg(
        F.count("*").alias("uses"), F.min("side").alias("side")
    )
    return degrees.filter("side = 0 AND uses > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, omitting the root's own row.

    Every edge must run from a larger ``node`` to a smaller ``other``. Implements the alternating
    large-star and small-star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). A path of n nodes takes about log n iterations, and the edge count never grows.
    """
    edges = checkpoint(edges)
    while not _is_star_forest(edges):
        symmetric_edges = _with_min_neighbour(
            edges.union(edges.select("other", "node"))
        )
        large_star = checkpoint(
            _distinct_edges(symmetric_edges.filter("other > node"), "other", "least")
        )
        endpoints = F.explode(F.array("node", "other"))
        edges = checkpoint(
            _distinct_edges(_with_min_neighbour(large_star), endpoints, "least")
        )
    return edges


def series_lineage(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Map each ledger or catalog series to its lineage and that lineage's current catalog name."""
    series_col = "normalized_series"
    mappings = checkpoint(
        ledger.select(*SOURCE_SERIES_KEY, series_col, F.lit(False).alias("listed"))
        .unionByName(
            catalog.select(*SOURCE_SERIES_KEY, series_col, F.lit(True).alias("listed"))
        )
        .groupBy(*SOURCE_SERIES_KEY, series_col)
        .agg(F.max("listed").alias("listed"))
    )
    # Link each code's series names to the smallest one to avoid generating all pairwise edges.
    min_names = mappings.groupBy(*SOURCE_SERIES_KEY).agg(
        F.min(series_col).alias("owner")
    )
    edges = skew_aware_join(
        mappings, min_names, SOURCE_SERIES_KEY, spread_by=[series_col]
    )
    roots = connected_components(_distinct_edges(edges, series_col, "owner")).toDF(
        series_col, "root"
    )
    nodes = checkpoint(
        edges.groupBy(series_col)
        .agg(
            F.max("listed").alias("listed"),
            F.count_if(F.expr(f"owner = {series_col}")).alias("codes"),
        )
        .join(roots, series_col, "left")
        .withColumn("lineage", F.coalesce("root", series_col))
    )
    lineages = nodes.groupBy("lineage").agg(
        F.count("*").alias("name_count"),
        F.sum("codes").alias("code_count"),
        F.min(F.when(F.col("listed"), F.col(series_col))).alias("current_series"),
    )
    return skew_aware_join(nodes, lineages, ["lineage"], spread_by=[series_col]).select(
        series_col, *lineages.columns
    )
