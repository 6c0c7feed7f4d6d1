"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsift.session import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: every linked node with the smallest node that it reaches.

    ``links`` has two LONG columns ``a`` and ``b``. In each round all neighbours
    of a node are hung below its smallest neighbour, first the larger ones and
    then the smaller ones, so chains halve. A node with very many neighbours
    costs one row per neighbour, never a gathered list.
    """
    links = saved(links.where("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "components")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        root = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        below = both.where("b > a").join(root, "a").selectExpr("b AS a", "root AS b").where("a != b").distinct()
        root = below.groupBy("a").agg(F.min("b").alias("root"))
        hung = below.join(root, "a")
        links = hung.selectExpr("b AS a", "root AS b").union(hung.selectExpr("a", "root AS b")).where("a != b").distinct()
        links = saved(links, "components")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        before = now
