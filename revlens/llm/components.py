"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.store import stored


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of `edges` (u, v: bigint) with the smallest node it can reach.

    Alternating star contraction: each node hands its larger neighbours to
    its smallest one, then does the same with its smaller neighbours, until
    the edges form stars. The number of passes grows with the logarithm of the
    longest path. Minima are combined before each shuffle, so a node with very
    many neighbours adds one row per task. Returns (node, component) for the
    nodes that have an edge to another node; self-edges and repeats are ignored.
    """
    forward = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    edges = stored(forward.distinct(), "edges")
    before, now = None, _state(edges)
    while now != before:
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = large.where("u <> v").distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = stored(small.union(lowest).where("u <> v").distinct(), "edges")
        before, now = now, _state(edges)
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
