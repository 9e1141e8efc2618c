"""Connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.operators.skew import lookup_join
from clicksieve.storage.workspace import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the ``(a, b)`` edges to ``root``, the smallest node in its component.

    Roots themselves have no row. Edges are rewired until every component is a star (Kiveris et
    al., "Connected components in MapReduce and beyond", 2014). A path of n nodes takes about
    log(n) iterations, and no node's adjacency list is ever collected in one place.
    """
    links = edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    while True:
        links = checkpoint(_small_star(_large_star(links)))
        if _is_star_forest(links):
            return links


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined = lookup_join(edges, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    source = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup_join(edges, min_neighbours, ["node"])
    return joined.select(source.alias("node"), F.col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("degree"), F.min("side").alias("side")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("degree") > 1)).isEmpty()
