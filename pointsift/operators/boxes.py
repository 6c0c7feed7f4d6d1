"""Square cells of any width with the bounds of what lies in them.

A cell's width is a power of two, so dividing a coordinate by it is exact and
narrow cells nest in wide ones at any magnitude. Cell numbers are whole
doubles for the same reason. Distances between the bounds of two cells are
computed like distances between points, and rounding never reverses an order:
if the nearest corners are too far apart, so is every pair of points.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOUNDS = ("x0", "x1", "y0", "y1")


def cell_number(v: Column, exponent: int | Column) -> Column:
    """The number of the cell of width ``2^exponent`` that a finite coordinate lies in."""
    scaled = v / (F.lit(2.0**exponent) if isinstance(exponent, int) else F.pow(F.lit(2.0), exponent))
    # From 2^53 on doubles are whole; a quotient beyond all doubles leaves the coordinate as its own number.
    whole = F.when(F.abs(scaled) < F.lit(2.0**53), F.floor(scaled).cast("double")).otherwise(scaled)
    return F.when(F.abs(scaled) < F.lit(math.inf), whole).otherwise(v) + F.lit(0.0)


def cells_around(a: Column, b: Column, reach: int) -> Column:
    """The cells up to ``reach`` columns and rows away, each once, as structs ``a, b``."""
    steps = [F.lit(float(k)) for k in range(-reach, reach + 1)]
    columns, rows = (F.array_distinct(F.array(*[v + k for k in steps])) for v in (a, b))
    return F.flatten(F.transform(columns, lambda p: F.transform(rows, lambda q: F.struct(p.alias("a"), q.alias("b")))))


def bounded(places: DataFrame, keys: Sequence[str], *more: Column) -> DataFrame:
    """One row per group of ``places`` with its bounds, the number of places and ``more`` aggregates."""
    bounds = [F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1")]
    return places.groupBy(*keys).agg(*bounds, F.count("*").alias("places"), *more)


def square_distances(one: str, other: str) -> tuple[Column, Column]:
    """Squared distance between the nearest and the farthest corners of two boxes; the arguments are prefixes of their columns."""
    def axis(low: str, high: str) -> tuple[Column, Column]:
        a0, a1, b0, b1 = (F.col(c) for c in (one + low, one + high, other + low, other + high))
        return F.greatest(F.lit(0.0), b0 - a1, a0 - b1), F.greatest(b1 - a0, a1 - b0)

    (near_x, far_x), (near_y, far_y) = axis("x0", "x1"), axis("y0", "y1")
    return near_x * near_x + near_y * near_y, far_x * far_x + far_y * far_y


def prefixed(boxes: DataFrame, prefix: str) -> DataFrame:
    """``boxes`` with ``prefix`` before every column name."""
    return boxes.select(*[F.col(c).alias(prefix + c) for c in boxes.columns])
