"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enginewatch.sources import sinks


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each ``node`` reaches (``component``).

    Takes edges (``a``, ``b``); only nodes with an edge are returned.  Each round
    links every node's larger neighbours to its smallest one, then every node's
    smaller neighbours likewise, until all components are stars.  The number of
    rounds grows with the logarithm of the graph's size.  Every round is
    written to the shared folder, so a lost executor costs one round at most.
    """
    spark = edges.sparkSession
    edges = sinks.stage(spark, edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while not _all_stars(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(
            F.explode(F.array(F.struct("a", "least"), F.struct(F.col("b").alias("a"), "least"))).alias("e")).select(
            F.col("e.a").alias("a"), F.col("e.least").alias("b"))
        edges = sinks.stage(spark, smaller.where("a <> b").distinct(), "edges")
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has either one edge to a smaller node or only edges to larger ones."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("up")), F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))).alias("e"))
    upward = ends.groupBy("e.node").agg(F.sum("e.up").alias("up"), F.count("*").alias("edges"))
    return upward.where("up > 0 and edges > 1").isEmpty()
