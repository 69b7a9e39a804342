"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime.llm.common import stored


def _stars(edges: DataFrame, low_only: bool) -> DataFrame:
    """Point the neighbours of each node ``a`` at its smallest neighbour ``m`` (or itself, if smaller)."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("m", "a"))
    linked = edges.join(least, "a")
    if low_only:  # all neighbours are smaller than a, which is moved too
        return linked.select(F.col("b").alias("a"), F.col("m").alias("b")).union(linked.select("a", F.col("m").alias("b"))).filter("a != b")
    return linked.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node that has an edge.

    ``edges`` has columns ``a`` and ``b``. Large-star and small-star steps
    alternate until nothing changes; each round is stored, and the number of
    rounds grows with the logarithm of a component's size. An empty graph gives
    an empty table.
    """
    def state(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    now = stored(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "graph")
    before, after = None, state(now)
    while before != after:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        now = stored(_stars(_stars(both, low_only=False), low_only=True).distinct(), "graph")
        before, after = after, state(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select(F.col("b"), F.col("b")).distinct())
