"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never increases, and a chain converges in a number of iterations logarithmic in its length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewaiter.operators.joins import lookup
from tidewaiter.sinks.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    edges = checkpoint(_orient_edges(edges, *edges.columns))
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _orient_edges(edges: DataFrame, src: Column | str, dst: Column | str) -> DataFrame:
    oriented = edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    return oriented.filter(F.col("high") != F.col("low")).distinct()


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup(edges, _find_min_neighbours(edges, "low"), ["low"])
    return _orient_edges(joined, "high", F.coalesce("lowest", "low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup(edges, _find_min_neighbours(edges, "high"), ["high"])
    src = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(F.col("low"))
    return _orient_edges(joined, src, "lowest")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        F.bool_or(F.col("end") == "high").alias("points_down"),
        F.count("*").alias("edges"),
    )
    return degrees.filter(F.col("points_down") & (F.col("edges") > 1)).isEmpty()
