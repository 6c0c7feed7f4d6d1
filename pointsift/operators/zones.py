"""Dense zones: groups of crowded points that chains of close neighbours link.

A *core* point has at least ``M`` neighbours closer than ``D``. Cells are so
narrow that all core points of a cell, and those of cells that touch, are
neighbours, so links run between cells and no pair is formed within a dense
area. Cells that do not touch are compared only if they are in different zones
so far, first by their bounds and then by ever smaller parts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsift.operators.boxes import bounded, cell_number, cells_around, prefixed, square_distances
from pointsift.operators.components import connected_components
from pointsift.operators.grid import check_radius, check_threshold
from pointsift.operators.neighbors import neighbor_counts
from pointsift.session import saved

#: Two boxes with at most this many pairs of places are compared place by place; others are cut into 8 by 8 parts.
FEW_PAIRS = 4096
SPLIT_BITS = 3


def _close_zones(pairs: DataFrame, places: DataFrame, exponent: int, square: float) -> DataFrame:
    """``a, b`` of the zones that two core places closer than the radius link.

    ``pairs`` has the zones ``a`` and ``b`` and, prefixed ``p_`` and ``q_``, a
    cell of each with its bounds. A pair of zones is done with its first link.
    """
    found = None
    while True:
        near, far = square_distances("p_", "q_")
        pairs = saved(pairs.withColumns({"near": near, "far": far}).where(F.col("near") < square), "zones")
        few = F.col("p_places") * F.col("q_places") <= FEW_PAIRS
        at = lambda side: places.select(
            *[cell_number(F.col(v), exponent).alias(side + c) for v, c in (("x", "a"), ("y", "b"))], *[F.col(v).alias(side + v) for v in ("x", "y")]
        )
        dx, dy = F.col("p_x") - F.col("q_x"), F.col("p_y") - F.col("q_y")
        tested = (
            pairs.where(few & (F.col("far") >= square)).select("a", "b", "p_a", "p_b", "q_a", "q_b")
            .join(at("p_").hint("merge"), ["p_a", "p_b"]).join(at("q_").hint("merge"), ["q_a", "q_b"]).where(dx * dx + dy * dy < square)
        )
        linked = saved(pairs.where(F.col("far") < square).select("a", "b").union(tested.select("a", "b")).distinct(), "zones")
        found = linked if found is None else found.union(linked)
        left = pairs.where(~few & (F.col("far") >= square)).join(linked, ["a", "b"], "left_anti").select("a", "b", "p_a", "p_b", "q_a", "q_b")
        if left.isEmpty():
            return found
        names = {"a": "x", "b": "y"}
        parts = places.select("x", "y", *[cell_number(F.col(v), exponent).alias(f"up_{c}") for c, v in names.items()],
                              *[cell_number(F.col(v), exponent - SPLIT_BITS).alias(c) for c, v in names.items()])
        parts = bounded(parts, ["up_a", "up_b", "a", "b"])
        for side in ("p_", "q_"):
            inner = prefixed(parts, side)
            left = left.withColumnsRenamed({side + c: f"{side}old_{c}" for c in names})
            above = [F.col(f"{side}old_{c}") == F.col(f"{side}up_{c}") for c in names]
            left = left.join(inner, above).drop(*[f"{side}{k}_{c}" for k in ("old", "up") for c in names])
        pairs, exponent = left, exponent - SPLIT_BITS


def dense_zones(points: DataFrame, radius: float, min_neighbors: int) -> DataFrame:
    """``id, core, zone`` for every point of ``id, x, y``.

    ``zone`` is the smallest id among the core points of a zone. A point that
    is no core point takes the zone of its nearest core neighbour, the one with
    the smaller id if two are equally near, and has none without such a
    neighbour. Coordinates must be finite and ids unique.
    """
    check_radius(radius)
    check_threshold("min_neighbors", min_neighbors)
    square = float(radius) * float(radius)
    counted = saved(neighbor_counts(points, radius, cap=min_neighbors).withColumn("core", F.col("neighbors") >= min_neighbors), "zones")
    # Touching cells span less than the radius from corner to corner.
    exponent = math.floor(math.log2(radius * 0.999 / (2 * math.sqrt(2))))
    reach = math.ceil(radius / 2.0**exponent) + 1
    cell = [cell_number(F.col(v), exponent).alias(c) for v, c in (("x", "a"), ("y", "b"))]
    places = saved(counted.where("core").groupBy("x", "y").agg(F.min("id").alias("id")).select("*", *cell), "zones")
    cells = saved(bounded(places, ["a", "b"], F.min("id").alias("node")), "zones")

    def around(distance: int, *columns: str) -> DataFrame:
        """Each cell with every later one nearby, ``q_`` before the columns of the latter."""
        spread = cells.select(*[F.col(c).alias(f"p_{c}") for c in ("a", "b", "node", *columns)], F.explode(cells_around(F.col("a"), F.col("b"), distance)).alias("to"))
        later = (F.col("to.a") > F.col("p_a")) | ((F.col("to.a") == F.col("p_a")) & (F.col("to.b") > F.col("p_b")))
        other = cells.select(*[F.col(c).alias(f"q_{c}") for c in ("a", "b", "node", *columns)]).hint("shuffle_hash")
        return spread.where(later).withColumns({"q_a": F.col("to.a"), "q_b": F.col("to.b")}).drop("to").join(other, ["q_a", "q_b"])

    touching = connected_components(around(1).select(F.col("p_node").alias("a"), F.col("q_node").alias("b")))
    named = cells.select("node").join(touching, "node", "left").select("node", F.coalesce("component", "node").alias("zone"))
    named = saved(named, "zones")
    zone = lambda side, name: named.select(F.col("node").alias(f"{side}node"), F.col("zone").alias(name))
    apart = around(reach, "x0", "x1", "y0", "y1", "places").join(zone("p_", "a"), "p_node").join(zone("q_", "b"), "q_node").where("a != b")
    joined = connected_components(_close_zones(apart.drop("p_node", "q_node"), places, exponent, square))
    whole = named.join(joined.select(F.col("node").alias("zone"), "component"), "zone", "left")
    zones = saved(cells.select("a", "b", "node").join(whole.select("node", F.coalesce("component", "zone").alias("zone")), "node").select("a", "b", "zone"), "zones")

    # A point that is no core point has few neighbours, so few such points share a cell and all pairs stay in proportion.
    edge = counted.where("NOT core").select("x", "y").distinct()
    asked = edge.select("x", "y", F.explode(cells_around(*[cell_number(F.col(v), exponent) for v in ("x", "y")], reach)).alias("to"))
    there = places.select("a", "b", F.col("x").alias("q_x"), F.col("y").alias("q_y"), F.col("id").alias("q_id")).hint("merge")
    dx, dy = F.col("x") - F.col("q_x"), F.col("y") - F.col("q_y")
    nearest = (
        asked.select("x", "y", "to.a", "to.b").join(there, ["a", "b"]).withColumn("square", dx * dx + dy * dy).where(F.col("square") < square)
        .groupBy("x", "y").agg(F.min(F.struct("square", "q_id", "a", "b")).alias("core")).select("x", "y", "core.a", "core.b")
    )
    where = places.select("x", "y", "a", "b").union(nearest).join(zones, ["a", "b"]).select("x", "y", "zone")
    return counted.select("id", "x", "y", "core").join(where, ["x", "y"], "left").select("id", "core", "zone")
