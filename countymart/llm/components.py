"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countymart.session import checkpointed


def _least(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def _unfinished(links: DataFrame) -> bool:
    """Whether some node still has two smaller neighbours, or one that has a smaller neighbour itself."""
    ends = links.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")), F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))))
    found = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("least"))
    return bool(found.filter("ups > 1 OR (ups = 1 AND least = 0)").limit(1).count())


def components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node it is connected with, for every node of `links` (a, b).

    In each round, every node first hands its larger neighbours over to its smallest
    one, then the smaller ones. This leaves one star for each component after a few
    rounds, however long its chains are. No node's neighbours are ever gathered in one
    row, and every round is saved. Links with a NULL end and of a node to itself don't count.
    """
    held = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    while _unfinished(held):
        both = held.unionByName(held.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_least(both), "a").filter("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        near = large.join(_least(large), "a")
        small = near.select(F.inline(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))))
        held = checkpointed(small.filter("a > b").distinct())
    roots = held.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return held.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
