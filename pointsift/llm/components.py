"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsift.session import run_folder


def saved(df: DataFrame) -> DataFrame:
    """The rows of ``df`` as a table in the session's shared checkpoint folder, so that no later step computes them again."""
    path = run_folder(df.sparkSession, "llm")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (``a``, ``b`` long) to the smallest node that it reaches.

    Returns ``node`` and ``component``. Each round hangs the larger neighbours
    of every node, then the smaller ones, below its smallest neighbour; the
    number of rounds grows with the logarithm of a component's width. Edges
    stay in tables throughout.
    """
    edges = saved(edges.where("a != b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        stars = both.where("b > a").join(least, "a").selectExpr("b a", "m b").where("a != b").distinct()
        least = stars.groupBy("a").agg(F.min("b").alias("m"))
        near = stars.join(least, "a")
        edges = saved(near.selectExpr("b a", "m b").union(near.selectExpr("a", "m b")).where("a != b").distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.selectExpr("a node", "b component").union(edges.selectExpr("b node", "b component").distinct())
        before = now
