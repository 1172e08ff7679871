"""Distributed connected components for graphs that do not fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from reviewmill.llm.staging import Materializer, aggregate_for_skew_join


def connected_components(id_pairs: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, the smallest id reachable from it.

    The root (smallest) node of a component has no output row. Alternates the large-star and small-star steps of
    Kiveris et al. (2014) until every component is a star. Neither step increases the edge count or collects a node's
    adjacency list.
    """
    edges = (
        id_pairs.toDF("a", "b")
        .filter("a != b")
        .select(greatest("a", "b").alias("a"), least("a", "b").alias("b"))
    )
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            return edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour, if that is smaller than the node itself."""
    min_neighbours = aggregate_for_skew_join(
        edges, "a", F.min("b").alias("smallest")
    ).withColumnRenamed("a", "b")
    return edges.join(min_neighbours, "b", "left").select(
        "a", coalesce("smallest", "b").alias("b")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = aggregate_for_skew_join(edges, "a", F.min("b").alias("smallest"))
    source_node = when(col("b") == col("smallest"), col("a")).otherwise(col("b"))
    return (
        edges.join(min_neighbours, "a")
        .select(source_node.alias("a"), col("smallest").alias("b"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node (one with a smaller neighbour) has degree 1."""
    endpoints = edges.select(posexplode(array("a", "b")).alias("is_smaller", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.min("is_smaller").alias("is_root")
    )
    return degrees.filter("is_root = 0 AND degree > 1").count() == 0
