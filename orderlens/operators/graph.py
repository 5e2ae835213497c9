"""Connected components of an undirected graph held as an edge DataFrame.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) shrink every component to a
star around its smallest node in O(log^2 n) rounds. Each round is a few
aggregates and joins; the edge set is checkpointed after every round so the
lineage stays short and a lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import checkpoint_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(
        edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest node around u."""
    adj = _both_ways(edges)
    low = adj.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = (adj.filter(F.col("v") > F.col("u")).join(low, "u")
           .select(F.col("v").alias("u"), F.col("m").alias("v")))
    return out.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    adj = _both_ways(edges).filter(F.col("v") < F.col("u"))
    low = adj.groupBy("u").agg(F.min("v").alias("m"))
    linked = adj.join(low, "u")
    out = (linked.filter(F.col("v") != F.col("m"))
           .select(F.col("v").alias("u"), F.col("m").alias("v"))
           .unionByName(low.select("u", F.col("m").alias("v"))))
    return out.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Every edge points from a node to the root of its component."""
    children = edges.groupBy("u").agg(F.count(F.lit(1)).alias("parents"))
    parents = edges.select(F.col("v").alias("u")).distinct()
    bad = (children.filter(F.col("parents") > 1).select("u")
           .unionByName(children.join(parents, "u").select("u")))
    return bad.isEmpty()


def connected_components(edges: DataFrame, src: str = "src",
                         dst: str = "dst") -> DataFrame:
    """Map every node that has an edge to the smallest node of its component.

    Returns ``node`` and ``component``.
    """
    checkpoint_dir(edges.sparkSession)
    current = (edges.select(F.greatest(src, dst).alias("u"),
                            F.least(src, dst).alias("v"))
               .filter(F.col("u") != F.col("v")).distinct()
               .checkpoint(eager=True))
    while not _is_star_forest(current):
        current = _small_star(_large_star(current)).checkpoint(eager=True)
    roots = current.select(F.col("v").alias("node"),
                           F.col("v").alias("component")).distinct()
    members = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.unionByName(roots)
