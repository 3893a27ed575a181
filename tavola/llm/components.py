"""Connected components of a large link graph, without a driver-side graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.llm.storage import durable


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every linked node.

    Links are undirected; NULL ends, repeats and self-links are ignored. Nodes
    without a link to another node are not returned. Alternates the two star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond":
    every step is a grouped minimum and a join, so a node with very many links
    is pre-aggregated and its join partition can be split.
    """
    a, b = F.col(left), F.col(right)
    edges = durable(
        links.where(a != b)
        .select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent"))
        .distinct()
    )
    before = _state(edges)
    while True:
        edges = durable(_small_star(_large_star(edges)))
        after = _state(edges)
        if after == before:
            return edges.select(F.col("child").alias("node"), F.col("parent").alias("component")).union(
                edges.select("parent", "parent").distinct()
            )
        before = after


def _state(edges: DataFrame) -> tuple:
    return tuple(
        edges.agg(
            F.count("*"),
            F.sum(F.xxhash64("child", "parent").cast("decimal(38,0)")),
        ).first()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a node is linked to the node's smallest neighbour."""
    both = edges.select(F.col("child").alias("u"), F.col("parent").alias("v")).union(
        edges.select("parent", "child")
    )
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (
        both.where("v > u").join(smallest, "u").where("v != m")
        .select(F.col("v").alias("child"), F.col("m").alias("parent")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours are linked to the smallest of them."""
    smallest = edges.groupBy("child").agg(F.min("parent").alias("m"))
    moved = (
        edges.join(smallest, "child").where("parent != m")
        .select(F.col("parent").alias("child"), F.col("m").alias("parent"))
    )
    return moved.union(smallest.select("child", "m")).distinct()
