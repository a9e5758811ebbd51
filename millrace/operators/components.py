"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.sources.staging import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node in ``edges`` (a, b: long): node, root (the smallest node of its component).

    Alternates two steps until every node points at its root. The large step
    links a node's larger neighbours to its smallest one, the small step links
    its smaller neighbours there. The edges never grow in number, each round
    about halves the longest path, and each is written to shared storage.
    """
    down = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    down, before = stored(down, "component-edges"), None
    while (now := _fingerprint(down)) != before:
        before = now
        both = down.union(down.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("edge"))
        down = stored(small.select("edge.a", "edge.b").where("a != b").distinct(), "component-edges")
    return down.select(F.col("a").alias("node"), F.col("b").alias("root")).union(down.select("b", "b").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
