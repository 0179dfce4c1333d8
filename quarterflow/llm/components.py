"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterflow.session import checkpointed, shuffles_removed


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every node on an edge.

    ``edges`` has two bigint columns ``a`` and ``b``, in any direction, with
    repeats and loops allowed; rows with a null end are left out. Alternates the
    large-star and small-star steps until only stars are left, which takes about
    the logarithm of the longest path. Every round is written to the shared
    checkpoint folder; no edge or label passes through the driver.
    """
    edges = edges.where("a IS NOT NULL AND b IS NOT NULL").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    edges = checkpointed(edges.distinct())  # read again for the loops, and costly to work out twice
    loops, pairs = edges.where("a = b"), edges.where("a > b")
    while not _stars(pairs):
        # large star: what is larger than a node is tied to the smallest node around it
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # small star: a node and what is smaller around it are tied to the smallest of these
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = checkpointed(small.union(least.select("a", "m")).distinct())
    roots = pairs.select(F.col("b").alias("a"), "b").union(loops)
    return pairs.union(roots).groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))


def _stars(pairs: DataFrame) -> bool:
    """Whether every node has one smaller node at most, and that one has none."""
    ends = pairs.select("a", F.lit(1).alias("smaller"), F.lit(0).alias("larger")).union(
        pairs.select("b", F.lit(0), F.lit(1))
    )
    with shuffles_removed(pairs.sparkSession):
        nodes = ends.groupBy("a").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
        return nodes.where("smaller > 0 AND smaller + larger > 1").isEmpty()
