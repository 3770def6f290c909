"""Distributed connected components for graphs that do not fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.operators.joins import lookup
from lakemill.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Large-star and small-star steps (Kiveris et al., 2014) alternate until every component is a star around its
    root. The edge count never grows, and the number of iterations grows with the logarithm of the component size.
    A node's neighbours are only aggregated and joined, never collected, so there is no limit on node degree.
    """
    columns = edge_list.columns
    edges = edge_list.select(
        F.greatest(*columns).alias("node"), F.least(*columns).alias("root")
    ).filter("node > root")
    while True:
        edges = materialize(edges.distinct(), "edges")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges), "edges"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("degree")
    )
    return degrees.filter("side = 0 AND degree > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup(edges, _get_min_neighbours(edges), {"root": "node"})
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return lookup(edges, _get_min_neighbours(edges), ["node"]).select(
        source.alias("node"), F.col("lowest").alias("root")
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))
