"""Exact neighbour counting without a nested-loop join.

A neighbour of a point is another point (a different id) at squared distance
``< D^2``; coincident points are neighbours of each other. Counting is an
equi-join on a private grid instead of a theta join:

1. Points are bucketed on a grid of side ``ratio * D`` and collapsed into
   distinct *locations* with a multiplicity, so a pile of copies at one spot
   costs one row from here on.
2. For every cell, the points of the cells that lie entirely within ``D`` of
   it ("full" cells) are summed at the cell level; no pair is formed.
3. With a cap (the outlier test needs only ``M`` neighbours), a location whose
   full cells already hold more than ``cap`` points is settled at the cap --
   dense areas never reach the pair step.
4. The remaining locations are sent to the cells that are partly within ``D``
   ("ring" cells), equi-joined there with the locations of those cells, and
   filtered on the exact squared distance.

The grid geometry keeps a relative margin of ``1e-3`` on both sides, so
rounding in the cell assignment can never move a pair across the line between
"counted without a test", "tested" and "too far". That needs exact cell
numbers, which this grid has up to ``|v| / side < 2^40``. Points farther out
are searched on a second grid whose cells widen with the magnitude of the
coordinate, and every pair that it brings together is tested.

With a cap, a location that reaches the pair step has at most ``cap`` points in
its full block, so each point is compared with at most ``cells * cap`` probing
points: the candidate pairs stay linear in the input at any density.

Full counts of all points, and counts in more than two dimensions, are made
between blocks of points instead (``blocks``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointsift.functions.cells import OUTERMOST
from pointsift.operators.blocks import counts_within
from pointsift.operators.grid import check_radius

# Grid side as a fraction of the radius: coarse for the capped search, where
# dense cells are settled without pairs, finer for uncapped counts, where a
# smaller ring of partly covered cells means fewer tested pairs.
CAPPED_RATIO = 0.35
UNCAPPED_RATIO = 0.15
MARGIN = 1e-3
# Without a cap, a cell of more points than this is split into 2^SPLIT_BITS by
# 2^SPLIT_BITS parts before its points are paired.
DENSE_CELL = 256
SPLIT_BITS = 3
MAX_CELL = float(2 ** 40)


def grid_offsets(ratio: float) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Offsets of the full and of the ring cells for a grid of side ``ratio * D``.

    Distances are in units of ``D``. A cell at offset ``(da, db)`` is full when
    its farthest point is closer than ``1 - MARGIN`` to every point of the
    centre cell, and a ring cell when its nearest point may be closer than
    ``1 + MARGIN`` but it is not full.
    """
    reach = math.ceil((1 + MARGIN) / ratio) + 1
    full, ring = [], []
    for da in range(-reach, reach + 1):
        for db in range(-reach, reach + 1):
            near = ratio * math.hypot(max(0, abs(da) - 1), max(0, abs(db) - 1))
            far = ratio * math.hypot(abs(da) + 1, abs(db) + 1)
            if far < 1 - MARGIN:
                full.append((da, db))
            elif near < 1 + MARGIN:
                ring.append((da, db))
    return full, ring


def _offset_array(offsets: Sequence[tuple[int, ...]], names: Sequence[str]) -> Column:
    """The offsets as an array of structs.

    One literal per coordinate keeps the plan small: Spark visits every literal
    again with each operator that is added on top.
    """
    columns = [F.lit(np.array(values, dtype=np.int64)) for values in zip(*offsets)]
    fields = ", ".join(f"{n}: bigint" for n in names)
    return F.arrays_zip(*columns).cast(f"array<struct<{fields}>>")


def _grid_cell(col: Column, side: float) -> Column:
    """Cell number; all coordinates too large for one share the outermost cell."""
    return F.floor(F.greatest(F.least(col / F.lit(side), F.lit(OUTERMOST)), F.lit(-OUTERMOST))).cast("long")


def _far_cell(v: Column, radius: float) -> Column:
    """Cell number of a coordinate of any finite magnitude.

    Cells are at least ``D`` wide. Their width is a power of two that doubles
    with the coordinate's, so cell numbers stay small and exact, and every
    border between two widths is also a border between two cells.
    """
    least = math.ceil(math.log2(radius))
    size = F.abs(v)
    # The logarithm may round up to the next power of two, which the comparison takes back.
    guess = F.floor(F.log2(F.greatest(size, F.lit(2.0 ** (least + 36)))))
    power = guess - F.when(size < F.pow(F.lit(2.0), guess), 1).otherwise(0)
    power = F.greatest(power, F.lit(least + 36))
    cell = F.floor(v / F.pow(F.lit(2.0), power - 36))
    return (cell + (power - least) * F.lit(1 << 40)).cast("long")


def _far_counts(targets: DataFrame, probes: DataFrame, keys: Sequence[str], radius: float, itself: int) -> DataFrame:
    """``keys..., _x, _y, _n`` for probe locations, counted among weighted target locations at any magnitude."""
    def reached(c: str) -> Column:
        v = F.col(c)
        return F.array_distinct(F.array(*[_far_cell(v + F.lit(d), radius) for d in (-radius, 0.0, radius)]))

    asked = probes.select(*keys, "_x", "_y", F.explode(reached("_x")).alias("_fa"), F.col("_y").alias("_yy"))
    asked = asked.select(*keys, "_x", "_y", "_fa", F.explode(reached("_yy")).alias("_fb"))
    there = targets.select(
        *keys, _far_cell(F.col("_x"), radius).alias("_fa"), _far_cell(F.col("_y"), radius).alias("_fb"),
        F.col("_x").alias("_tx"), F.col("_y").alias("_ty"), "_w",
    )
    return (
        asked.join(_partner_side(there), [*keys, "_fa", "_fb"])
        .filter(_squared_distance(F.col("_x"), F.col("_y"), F.col("_tx"), F.col("_ty")) < F.lit(float(radius) ** 2))
        .groupBy(*keys, "_x", "_y")
        .agg((F.sum("_w") - itself).alias("_n"))
    )


def _cell_bounds(x: Column, y: Column, a: Column, b: Column, side: float) -> tuple[Column, Column]:
    """Squared nearest and farthest distance from ``(x, y)`` to cell ``(a, b)``."""
    def axis(v: Column, c: Column) -> tuple[Column, Column]:
        lo = c.cast("double") * F.lit(side)
        hi = (c + 1).cast("double") * F.lit(side)
        near = F.greatest(F.lit(0.0), lo - v, v - hi)
        far = F.greatest(F.abs(v - lo), F.abs(v - hi))
        return near, far

    nx, fx = axis(x, a)
    ny, fy = axis(y, b)
    return nx * nx + ny * ny, fx * fx + fy * fy


def _split_dense_cells(crossing: DataFrame, cells: DataFrame, locations: DataFrame,
                       keys: Sequence[str], side: float) -> tuple[DataFrame, DataFrame]:
    """Replace dense cells by their parts.

    ``crossing`` has probe locations with the cells ``_ta, _tb`` that their
    circle may cross. Returns those rows with the part ``_pa, _pb`` (null: the
    cell is whole) and its ``_size``, and ``locations`` with the same columns.
    A part's number holds its cell's number in the upper bits, as cells are
    split by a power of two.
    """
    dense = cells.filter(F.col("_size") > DENSE_CELL).select(*keys, "_a", "_b", F.lit(True).alias("_dense"))
    placed = locations.join(dense, [*keys, "_a", "_b"], "left")
    part = side / (1 << SPLIT_BITS)
    placed = placed.select(
        *keys, F.col("_a").alias("_ta"), F.col("_b").alias("_tb"),
        *[F.when(F.col("_dense"), _grid_cell(F.col(v), part)).alias(p) for v, p in (("_x", "_pa"), ("_y", "_pb"))],
        F.col("_x").alias("_tx"), F.col("_y").alias("_ty"), "_w",
    )
    parts = placed.filter(F.col("_pa").isNotNull()).groupBy(*keys, "_ta", "_tb", "_pa", "_pb").agg(F.sum("_w").alias("_part_size"))
    split = crossing.join(_lookup_side(parts), [*keys, "_ta", "_tb"], "left")
    return split.withColumn("_size", F.coalesce("_part_size", "_size")).drop("_part_size"), placed


def _lookup_side(df: DataFrame) -> DataFrame:
    """Mark a one-row-per-key table joined to a side fanned out by offsets.

    Spark's static size estimate of a generated side ignores the fan-out, so
    without a hint it may broadcast that side -- dozens of rows per input row.
    The hint makes the join a shuffled hash join that builds on this side,
    whose keys are unique, and streams the fanned-out rows.
    """
    return df.hint("shuffle_hash")


def _partner_side(df: DataFrame) -> DataFrame:
    """Mark the point side of a pair join as a sort-merge join input.

    A crowded cell can put a large share of all points under one key; a
    sort-merge join spills instead of building that key in memory, and
    adaptive execution splits the skewed partition across tasks.
    """
    return df.hint("merge")


def _squared_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    dx = x1 - x2
    dy = y1 - y2
    return dx * dx + dy * dy


def _all_counts(points: DataFrame, radius: float, keys: Sequence[str], id_col: str,
                x: str, y: str, carry: Sequence[str]) -> DataFrame:
    """``neighbor_counts`` of all points without a cap.

    The neighbours of all points together grow with the square of the density,
    so they are counted between blocks of points and never become rows.
    """
    pts = points.dropna(subset=[*keys, x, y]).select(*dict.fromkeys([*keys, id_col, x, y, *carry]), _set_name(keys), F.array(x, y).alias("_p"))
    locations = pts.groupBy("_set", "_p").agg(F.count(F.lit(1)).alias("_w"), F.lit(True).alias("_asked"))
    return pts.join(counts_within(locations, radius), ["_set", "_p"]).select(
        *keys, id_col, x, y, *carry, (F.col("_n") - 1).cast("long").alias("neighbors")
    )


def _set_name(keys: Sequence[str]) -> Column:
    """One string for the values of ``keys``."""
    return (F.to_json(F.struct(*keys)) if keys else F.lit("")).alias("_set")


def neighbor_counts(points: DataFrame, radius: float, cap: int | None = None,
                    keys: Sequence[str] = (), id_col: str = "id",
                    x: str = "x", y: str = "y",
                    probes: DataFrame | None = None,
                    carry: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """``keys..., id, x, y, carry..., neighbors`` for every probe point.

    ``points`` are the points neighbours are counted among; ``probes`` (default:
    all of ``points``) are the points whose counts are returned; they need the
    key, id and coordinate columns plus ``carry``, which is copied to the
    output. Points only meet points with the same ``keys`` values. With ``cap``
    the count is ``least(true count, cap)``.

    Probes must be among ``points`` and do not count themselves. With
    ``weight``, a column of ``points``, neighbours count by their weight and a
    probe by its own: 0 makes it a place to count around and nothing else.
    """
    check_radius(radius)
    if cap is not None and cap < 0:
        raise ValueError(f"cap must be non-negative, got {cap!r}")
    keys = list(keys)
    if cap is None and probes is None and weight is None:
        return _all_counts(points, radius, keys, id_col, x, y, carry)
    ratio = CAPPED_RATIO if cap is not None else UNCAPPED_RATIO
    side = ratio * radius
    full, ring = grid_offsets(ratio)
    sq_radius = F.lit(float(radius) * float(radius))

    def located(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
        return df.select(
            *keys,
            F.col(id_col).alias("_id"),
            F.col(x).alias("_x"),
            F.col(y).alias("_y"),
            _grid_cell(F.col(x), side).alias("_a"),
            _grid_cell(F.col(y), side).alias("_b"),
            *extra,
        )

    def beyond(limit: float) -> Column:
        return F.greatest(F.abs("_x"), F.abs("_y")) >= F.lit(limit * side)

    loc_keys = [*keys, "_a", "_b", "_x", "_y"]
    size = F.sum(weight) if weight else F.count(F.lit(1))
    itself = 0 if weight else 1
    everywhere = located(points, [weight] if weight else []).groupBy(*loc_keys).agg(size.alias("_w"))
    locations = everywhere.filter(~beyond(MAX_CELL))
    cells = locations.groupBy(*keys, "_a", "_b").agg(F.sum("_w").alias("_size"))

    full_counts = (
        cells.select(*keys, "_a", "_b", "_size", F.inline(_offset_array(full, ["_da", "_db"])))
        .select(
            *keys,
            (F.col("_a") + F.col("_da")).alias("_a"),
            (F.col("_b") + F.col("_db")).alias("_b"),
            F.col("_size"),
            ((F.col("_da") == 0) & (F.col("_db") == 0)).alias("_own"),
        )
        .groupBy(*keys, "_a", "_b")
        .agg(F.sum("_size").alias("_full"), F.max("_own").alias("_own"))
        .filter(F.col("_own"))
        .drop("_own")
    )

    probe_pts = located(points if probes is None else probes, carry)
    all_probes = (
        everywhere.select(*loc_keys)
        if probes is None
        else located(probes).select(*loc_keys).dropDuplicates()
    )
    # Probes up to half the exact range find all their neighbours within it.
    probe_locs = all_probes.filter(~beyond(MAX_CELL / 2))
    far_probes = all_probes.filter(beyond(MAX_CELL / 2))
    with_full = probe_locs.join(full_counts, [*keys, "_a", "_b"])

    if cap is not None:
        settled = with_full.filter(F.col("_full") > cap).select(
            *loc_keys, F.lit(cap).cast("long").alias("_n")
        )
        pending = with_full.filter(F.col("_full") <= cap)
    else:
        settled = None
        pending = with_full

    # Ring cells are first judged against each location's exact position: a
    # cell entirely inside the radius adds its size, one entirely outside is
    # dropped, and only the cells the circle crosses go on to the pair test.
    ring_cells = (
        pending.select(*loc_keys, F.inline(_offset_array(ring, ["_da", "_db"])))
        .select(
            *loc_keys,
            (F.col("_a") + F.col("_da")).alias("_ta"),
            (F.col("_b") + F.col("_db")).alias("_tb"),
        )
        .join(
            _lookup_side(cells.select(*keys, F.col("_a").alias("_ta"), F.col("_b").alias("_tb"), "_size")),
            [*keys, "_ta", "_tb"],
        )
    )
    def judged(a: str, b: str, width: float) -> tuple[Column, Column]:
        near2, far2 = _cell_bounds(F.col("_x"), F.col("_y"), F.col(a), F.col(b), width)
        return far2 < F.lit((radius * (1 - MARGIN)) ** 2), near2 >= F.lit((radius * (1 + MARGIN)) ** 2)

    def sizes(df: DataFrame) -> DataFrame:
        return df.select(*loc_keys, F.lit(0).cast("long").alias("_full"), F.col("_size").alias("_ring"))

    inside, outside = judged("_ta", "_tb", side)
    whole_cells = sizes(ring_cells.filter(inside))
    crossing = ring_cells.filter(~inside & ~outside)
    place = ["_ta", "_tb"]
    if cap is None:
        crossing, targets = _split_dense_cells(crossing, cells, locations, keys, side)
        inside, outside = [F.col("_pa").isNotNull() & found for found in judged("_pa", "_pb", side / (1 << SPLIT_BITS))]
        whole_cells = whole_cells.unionByName(sizes(crossing.filter(inside)))
        crossing = crossing.filter(~inside & ~outside)
        # A whole cell is its own only part.
        crossing, targets = [df.withColumns({p: F.coalesce(p, F.lit(0)) for p in ("_pa", "_pb")}) for df in (crossing, targets)]
        place += ["_pa", "_pb"]
    else:
        targets = locations.select(
            *keys, F.col("_a").alias("_ta"), F.col("_b").alias("_tb"), F.col("_x").alias("_tx"), F.col("_y").alias("_ty"), "_w"
        )
    ring_hits = (
        crossing.select(*loc_keys, *place)
        .join(_partner_side(targets), [*keys, *place])
        .filter(_squared_distance(F.col("_x"), F.col("_y"), F.col("_tx"), F.col("_ty")) < sq_radius)
        .select(*loc_keys, F.lit(0).cast("long").alias("_full"), F.col("_w").alias("_ring"))
        .unionByName(whole_cells)
    )
    counted = (
        pending.select(*loc_keys, "_full", F.lit(0).cast("long").alias("_ring"))
        .unionByName(ring_hits)
        .groupBy(*loc_keys)
        .agg((F.sum("_full") + F.sum("_ring") - itself).alias("_n"))
    )
    if cap is not None:
        counted = counted.select(*loc_keys, F.least(F.col("_n"), F.lit(cap).cast("long")).alias("_n"))
        counted = counted.unionByName(settled)
    far = _far_counts(everywhere.filter(beyond(MAX_CELL / 4)), far_probes, keys, radius, itself)
    if cap is not None:
        far = far.withColumn("_n", F.least("_n", F.lit(cap).cast("long")))
    counted = counted.unionByName(
        far.select(*keys, _grid_cell(F.col("_x"), side).alias("_a"), _grid_cell(F.col("_y"), side).alias("_b"), "_x", "_y", "_n")
    )

    return probe_pts.join(counted, loc_keys).select(
        *keys,
        F.col("_id").alias(id_col),
        F.col("_x").alias(x),
        F.col("_y").alias(y),
        *carry,
        F.col("_n").cast("long").alias("neighbors"),
    )


def points_near(probes: DataFrame, points: DataFrame, radius: float,
                keys: Sequence[str] = (), id_col: str = "id",
                x: str = "x", y: str = "y") -> DataFrame:
    """Distinct ``keys..., id`` of the points within ``D`` of some probe.

    A point is listed when its squared distance to a probe is ``< D^2``; a
    probe that is itself among ``points`` lists itself. Used to find the
    points whose counts a removal or an update can change.
    """
    check_radius(radius)
    keys = list(keys)
    side = CAPPED_RATIO * radius
    full, ring = grid_offsets(CAPPED_RATIO)
    probe_locs = probes.select(
        *keys,
        F.col(x).alias("_x"),
        F.col(y).alias("_y"),
        _grid_cell(F.col(x), side).alias("_a"),
        _grid_cell(F.col(y), side).alias("_b"),
    ).dropDuplicates()
    targets = points.select(
        *keys,
        F.col(id_col).alias("_id"),
        F.col(x).alias("_tx"),
        F.col(y).alias("_ty"),
        _grid_cell(F.col(x), side).alias("_ta"),
        _grid_cell(F.col(y), side).alias("_tb"),
    )
    sq_radius = F.lit(float(radius) * float(radius))
    return (
        probe_locs.select(*keys, "_x", "_y", "_a", "_b",
                          F.inline(_offset_array(full + ring, ["_da", "_db"])))
        .select(
            *keys, "_x", "_y",
            (F.col("_a") + F.col("_da")).alias("_ta"),
            (F.col("_b") + F.col("_db")).alias("_tb"),
        )
        .join(_partner_side(targets), [*keys, "_ta", "_tb"])
        .filter(_squared_distance(F.col("_x"), F.col("_y"), F.col("_tx"), F.col("_ty")) < sq_radius)
        .select(*keys, F.col("_id").alias(id_col))
        .dropDuplicates()
    )


def neighbor_counts_nd(points: DataFrame, radius: float, cap: int | None = None,
                       keys: Sequence[str] = (), id_col: str = "id",
                       coords: str = "coords") -> DataFrame:
    """``keys..., id, neighbors`` for d-dimensional points in an array column.

    All points sharing ``keys`` must have arrays of one length. Neighbours are
    tested on the full squared Euclidean distance. With ``cap`` the count is
    ``least(true count, cap)``, and points that find ``cap`` neighbours close
    by are not compared with any others.
    """
    check_radius(radius)
    keys = list(keys)
    pts = points.dropna(subset=[*keys, coords])
    pts = pts.select(*keys, F.col(id_col).alias("_id"), F.col(coords).alias("_p"), _set_name(keys))
    locations = pts.groupBy("_set", "_p").agg(F.count(F.lit(1)).alias("_w"), F.lit(True).alias("_asked"))
    found = counts_within(locations, radius, None if cap is None else cap + 1)
    counts = F.col("_n") - 1
    if cap is not None:
        counts = F.least(F.coalesce(counts, F.lit(cap)), F.lit(cap))
    return pts.join(found, ["_set", "_p"], "inner" if cap is None else "left").select(
        *keys, F.col("_id").alias(id_col), counts.cast("long").alias("neighbors")
    )
