"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkids.llm.rows import stored


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node with
    an edge to another.

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours on its smallest neighbour, then its smaller ones. The number of
    rounds grows with the logarithm of the longest path. Each node's minimum is
    a partial aggregate, so a node with very many edges is never gathered.
    Edges with a null end and loops are ignored.
    """
    edges = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    edges = stored(edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") > F.col("low"))).distinct(), "components")
    state = None
    while state != (state := _checksum(edges)):
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        large = _hang(both, both.where("other > node"))
        pairs = large.select(F.col("other").alias("node"), F.col("root").alias("other"))
        small = _hang(pairs, pairs).select("other", "root").union(_hang(pairs, pairs).select("node", "root"))
        edges = stored(small.toDF("high", "low").where("high > low").distinct(), "components")
    return edges.toDF("node", "root")


def _hang(pairs: DataFrame, moved: DataFrame) -> DataFrame:
    """``moved`` with ``root``: the smallest of each node and its partners."""
    least = pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
    return moved.join(least, "node")


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
