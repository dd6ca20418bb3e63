"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows logarithmically with component size, and the edge count never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.joins import lookup_join
from tiffin.storage.scratch import Scratch


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given edges between ``node`` and ``neighbour``.

    The component ID is its smallest node. Nodes with only self-loops are excluded.
    """
    scratch = Scratch(input_edges.sparkSession)
    canonical_edges = input_edges.selectExpr(
        "greatest(node, neighbour) AS high", "least(node, neighbour) AS low"
    )
    edges = scratch.keep(canonical_edges.filter("high != low").distinct())
    while not is_star_forest(edges):
        with scratch:
            scratch = Scratch(input_edges.sparkSession)
            edges = scratch.keep(_small_star(_large_star(edges)))
    roots = edges.selectExpr("low AS node", "low AS component").distinct()
    return edges.selectExpr("high AS node", "low AS component").union(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(F.col("high").alias("node")).agg(
        F.expr("min(low) AS least")
    )
    joined = lookup_join(edges, min_neighbours.withColumnRenamed("node", "low"), "low")
    return joined.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.expr("min(low) AS least"))
    return (
        lookup_join(edges, min_neighbours, "high")
        .selectExpr("IF(low = least, high, low) AS high", "least AS low")
        .distinct()
    )


def is_star_forest(edges: DataFrame) -> bool:
    """Return whether the ``high`` to ``low`` edges form a star forest, i.e. every ``high`` node has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(is_high) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )
