"""Neighbour counts around a limited number of places, with a short plan.

A search over all points gains from several levels of cells. After a small
change only some places need a new count, and then the number of Spark stages
takes more time than the rows. Here a count is one join on cells.

Two points of a cell are always neighbours. If no cell holds more than ``M``
places to count around, each point is compared with a bounded number of them,
however crowded it is where the point lies.

For the same reason all points of a cell with more than ``M`` points have ``M``
neighbours. The sizes of the cells tell which cells are still open; only their
points are counted around, and only points close to them are looked at.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsift.operators.boxes import cell_number, cells_around
from pointsift.operators.neighbors import neighbor_counts
from pointsift.session import saved


def cell_exponent(radius: float) -> int:
    """The widest cells, as a power of two, whose diagonal is shorter than ``radius``."""
    return math.floor(math.log2(0.7 * radius))


def located(points: DataFrame, radius: float) -> DataFrame:
    """``points`` with their cell ``a, b``; any two points of a cell are neighbours."""
    exponent = cell_exponent(radius)
    return points.select("*", cell_number(F.col("x"), exponent).alias("a"), cell_number(F.col("y"), exponent).alias("b"))


def surroundings(cells: DataFrame, radius: float, *more: str) -> DataFrame:
    """``a, b, more...`` of all cells in which neighbours of points in ``cells`` can lie, each once."""
    reach = math.ceil(radius / 2.0 ** cell_exponent(radius))
    # Spark's estimate ignores how many cells each one becomes; without the hint it may broadcast them all.
    return cells.select(*more, F.inline(cells_around(F.col("a"), F.col("b"), reach))).select("a", "b", *more).distinct().hint("merge")


def sparse_cells(sizes: DataFrame, radius: float, least: int) -> DataFrame:
    """``a, b`` of the cells of ``sizes`` whose points may have fewer than ``least`` neighbours.

    Cells next to a cell can lie within ``radius`` of all its points, so that
    their points count, too. They may be outliers themselves: a cell that is
    left out need not stay crowded when outliers are taken away.
    """
    width = 2.0 ** cell_exponent(radius)
    within = [(p, q) for p in (-1, 0, 1) for q in (-1, 0, 1)
              if ((abs(p) + 1) ** 2 + (abs(q) + 1) ** 2) * width * width < radius * radius or p == q == 0]
    steps = [F.struct(F.lit(float(p)).alias("p"), F.lit(float(q)).alias("q")) for p, q in within]
    # Farther out the number of the next cell may not be a double, so each cell there counts for itself.
    exact = F.greatest(F.abs("a"), F.abs("b")) < F.lit(2.0**52)
    own = F.array(steps[within.index((0, 0))])
    reached = sizes.select("a", "b", "size", F.inline(F.when(exact, F.array(*steps)).otherwise(own)))
    sums = reached.groupBy((F.col("a") + F.col("p")).alias("a"), (F.col("b") + F.col("q")).alias("b")).agg(
        F.sum("size").alias("size"), F.max(F.expr("p = 0 AND q = 0")).alias("own"))
    return sums.where(F.col("own") & (F.col("size") <= least)).select("a", "b")


def open_cells(sizes: DataFrame, radius: float, least: int, asked: DataFrame | None = None) -> DataFrame:
    """``a, b, open`` of the cells of ``sizes`` that a search for points with fewer than ``least`` neighbours must read.

    ``open`` ones hold at most ``least`` points and, if ``asked`` is given, are
    among its cells; all others are only near an open one. The table is stored,
    so that Spark knows its size and sends it to the points if it is small.
    """
    few = sizes.where(F.col("size") <= least).select("a", "b")
    few = saved(few if asked is None else few.join(asked.select("a", "b").distinct(), ["a", "b"], "left_semi"), "recounts")
    near = sizes.join(surroundings(few, radius), ["a", "b"], "left_semi").select("a", "b")
    return saved(near.join(few.withColumn("few", F.lit(True)), ["a", "b"], "left").select("a", "b", F.col("few").isNotNull().alias("open")), "recounts")


def outside_crowds(points: DataFrame, radius: float, least: int, asked: DataFrame | None = None) -> DataFrame:
    """``id, x, y, a, b, open`` of the points in ``open_cells``."""
    there = located(points.select("id", "x", "y"), radius)
    sizes = saved(there.groupBy("a", "b").agg(F.count("*").alias("size")), "recounts")
    cells = open_cells(sizes, radius, least, None if asked is None else located(asked, radius))
    return saved(there.join(cells, ["a", "b"]).select("id", "x", "y", "a", "b", "open"), "recounts")


def full_counts(probes: DataFrame, points: DataFrame, radius: float, most: int = 64) -> DataFrame:
    """``id, neighbors`` of every probe, a place ``id, x, y`` that is itself among ``points``.

    Coordinates are finite and of any size. The probes are counted first: if a
    cell holds more than ``most`` of them, the search over all points finds the
    same counts with fewer pairs.
    """
    places = located(probes.select("id", "x", "y"), radius)
    largest = places.groupBy("a", "b").count().agg(F.max("count")).first()[0]
    if largest is not None and largest > most:
        return neighbor_counts(points, radius, probes=probes).select("id", "neighbors")
    return counted(places, located(points.select("id", "x", "y"), radius), radius)


def counts_outside_crowds(probes: DataFrame, points: DataFrame, radius: float, least: int) -> DataFrame:
    """``id, neighbors`` of the probes whose cell holds at most ``least`` points.

    All other probes have ``least`` neighbours or more and are left out.
    """
    near = outside_crowds(points, radius, least, probes)
    few = near.where("open").select("a", "b").distinct()
    return counted(located(probes.select("id", "x", "y"), radius).join(few, ["a", "b"], "left_semi"), near, radius)


def neighbor_pairs(probes: DataFrame, points: DataFrame, radius: float, *keys: str) -> DataFrame:
    """``id, other, keys...``: every located probe with each of the located ``points`` within ``radius`` and equal ``keys``, itself included."""
    reach = math.ceil(radius / 2.0 ** cell_exponent(radius))
    asked = probes.select("id", "x", "y", *keys, F.inline(cells_around(F.col("a"), F.col("b"), reach)))
    there = points.select("a", "b", *keys, F.col("id").alias("other"), F.col("x").alias("px"), F.col("y").alias("py"))
    # A crowded cell is one key; a sort-merge join spills, and adaptive execution splits it.
    return asked.join(there.hint("merge"), ["a", "b", *keys]).filter(
        F.expr("(x - px) * (x - px) + (y - py) * (y - py)") < F.lit(radius * radius)).select("id", "other", *keys)


def counted(probes: DataFrame, points: DataFrame, radius: float) -> DataFrame:
    """``id, neighbors`` of located probes that are themselves among the located ``points``."""
    return neighbor_pairs(probes, points, radius).groupBy("id").agg((F.count("*") - 1).alias("neighbors"))
