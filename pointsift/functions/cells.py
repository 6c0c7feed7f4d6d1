"""Grid-cell expressions for the cell-based outlier approximation.

A point (x, y) falls into the square cell (i, j) of side ``D / (2 * sqrt(2))``.
With that side every point of the 3x3 block around a cell is closer than D to
every point of the centre cell, and every point outside the 7x7 block is at
least ``3 * side > D`` away, which is what makes the approximation sound.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# "shift" truncates toward zero and then subtracts one for negative
# coordinates, so a cell never straddles zero. "truncate" is the legacy rule
# that truncates toward zero only; row and column 0 are then twice as wide.
CELL_RULES = ("shift", "truncate")


# Cell numbers end here. Coordinates too large for a number of their own share
# the outermost cell, which leaves room for the cells around it.
OUTERMOST = float(2 ** 62)


def cell_side(radius: float) -> float:
    """Side of a grid cell for radius ``radius``: ``D / (2 * sqrt(2))``."""
    return radius / (2 * math.sqrt(2))


def is_finite(col: Column | str) -> Column:
    """True when the value is neither null, NaN nor infinite."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(math.inf))


def cell_index(col: Column | str, radius: float, rule: str = "shift") -> Column:
    """Cell index of a coordinate under ``rule`` as a BIGINT column, between -2^62 - 1 and 2^62."""
    if rule not in CELL_RULES:
        raise ValueError(f"unknown cell rule {rule!r}; expected one of {CELL_RULES}")
    c = F.col(col) if isinstance(col, str) else col
    scaled = F.greatest(F.least(c / F.lit(cell_side(radius)), F.lit(OUTERMOST)), F.lit(-OUTERMOST))
    truncated = scaled.cast("long")
    if rule == "truncate":
        return truncated
    return truncated - F.when(c < 0, F.lit(1)).otherwise(F.lit(0)).cast("long")


def whole_cell(col: str, radius: float, rule: str = "shift") -> Column:
    """Cell index as a whole DOUBLE, for coordinates of any finite size."""
    scaled = F.col(col) / F.lit(cell_side(radius))
    # Doubles from 2^53 on are whole already; adding zero turns -0 into 0.
    whole = F.when(F.abs(scaled) < F.lit(2.0 ** 53), scaled.cast("long").cast("double")).otherwise(scaled) + F.lit(0.0)
    return whole - F.when(F.col(col) < 0, 1.0).otherwise(0.0) if rule == "shift" else whole
