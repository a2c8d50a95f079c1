"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratiform.operators.dealing import join_dealt_anew
from stratiform.session import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node of ``links`` (columns a, b) but the roots.

    Two steps alternate: each node hands its larger neighbours, then its
    smaller ones, to the smallest it knows. The links stay as many, and become
    stars around the roots in a logarithmic number of rounds.
    """
    edges = written(
        links.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links"
    )
    while not _are_stars(edges):
        edges = written(_smaller_to_smallest(_larger_to_smallest(edges)), "links")
    return edges


def joined_components(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots``, as connected_components returned them, after further ``links`` (columns a, b).

    Only links between different components count, with the components as their
    ends, so a few of them take little more than reading ``roots``.
    """
    for end in ("a", "b"):
        links = links.join(roots.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}")), end, "left")
    joined = connected_components(links.select(F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b")))
    lower = joined.select(F.col("node").alias("root"), F.col("root").alias("lower"))
    moved = roots.join(lower, "root", "left").select("node", F.coalesce("lower", "root").alias("root"))
    return written(moved.unionByName(joined), "components")


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has a single root, and no root has one itself."""
    ends = edges.select("node", F.lit(1).alias("roots"), F.lit(0).alias("nodes")).unionByName(
        edges.select(F.col("root").alias("node"), F.lit(0).alias("roots"), F.lit(1).alias("nodes"))
    )
    return ends.groupBy("node").agg(F.sum("roots").alias("roots"), F.max("nodes").alias("nodes")).filter("roots > 1 or roots = 1 and nodes = 1").isEmpty()


def _larger_to_smallest(edges: DataFrame) -> DataFrame:
    """Links from the larger neighbours of each node to the smallest of all its neighbours and itself."""
    both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    smallest = both.groupBy("node").agg(F.min("root").alias("low")).select(F.col("node").alias("root"), F.least("node", "low").alias("low"))
    return join_dealt_anew(edges, smallest, ["root"]).select("node", F.col("low").alias("root"))


def _smaller_to_smallest(edges: DataFrame) -> DataFrame:
    """Links from each node and its neighbours, all of them smaller, to the smallest of these."""
    smallest = edges.groupBy("node").agg(F.min("root").alias("low"))
    moved = join_dealt_anew(edges, smallest, ["node"]).select(F.col("root").alias("node"), F.col("low").alias("root"))
    return moved.unionByName(smallest.withColumnRenamed("low", "root")).filter("node > root").distinct()
