"""Cell-based outlier approximation.

Points are mapped to square cells of side ``D / (2 * sqrt(2))``. For a cell
``C``, ``n3`` and ``n7`` are the numbers of points in the 3x3 and 7x7 blocks of
cells centred on ``C`` (own cell included, all 49 cells of the 7x7 block).

* ``sure``: ``n7 <= M`` -- every point of ``C`` is an exact outlier.
* ``uncertain``: ``n7 > M`` and ``n3 <= M`` -- the grid cannot tell.
* ``inlier``: ``n3 > M`` -- no point of ``C`` is an outlier.

All steps are aggregations over the non-empty cells, which are far fewer than
the points in dense data; no per-cell driver work and no joins between cells.
Every function takes optional ``keys``: columns that split the points into
independent point sets (a file, a day, a dataset) with their own grids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointsift.functions.cells import cell_index

STATUS_SURE = "sure"
STATUS_UNCERTAIN = "uncertain"
STATUS_INLIER = "inlier"


def _block_offsets():
    """The 49 offsets of the 7x7 block with a flag for the inner 3x3 block."""
    rows = []
    for di in range(-3, 4):
        for dj in range(-3, 4):
            rows.append(
                F.struct(
                    F.lit(di).cast("long").alias("di"),
                    F.lit(dj).cast("long").alias("dj"),
                    F.lit(max(abs(di), abs(dj)) <= 1).alias("inner"),
                    F.lit(di == 0 and dj == 0).alias("own"),
                )
            )
    return F.array(*rows)


def check_radius(radius: float) -> None:
    if not (isinstance(radius, (int, float)) and radius > 0 and radius < float("inf")):
        raise ValueError(f"radius must be finite and positive, got {radius!r}")


def check_threshold(name: str, value: int) -> None:
    if value < 0:
        raise ValueError(f"{name} must be non-negative, got {value!r}")


def assign_cells(points: DataFrame, radius: float, rule: str = "shift",
                 x: str = "x", y: str = "y") -> DataFrame:
    """Add the cell columns ``i, j`` of every point."""
    check_radius(radius)
    return points.withColumn("i", cell_index(x, radius, rule)).withColumn(
        "j", cell_index(y, radius, rule)
    )


def cell_counts(points: DataFrame, radius: float, rule: str = "shift",
                keys: Sequence[str] = (), x: str = "x", y: str = "y") -> DataFrame:
    """Histogram ``keys..., i, j, size`` of the non-empty cells.

    The count is combined on the map side, so a crowded cell costs one row per
    task before the shuffle.
    """
    cells = assign_cells(points.select(*keys, x, y), radius, rule, x, y)
    return cells.groupBy(*keys, "i", "j").agg(F.count(F.lit(1)).alias("size"))


def cell_neighborhoods(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``keys..., i, j, size, n3, n7`` for every non-empty cell of a histogram.

    Each cell sends its size to the 49 cells of its 7x7 block; summing what a
    cell receives gives its block totals. Only cells that received their own
    contribution are non-empty and kept.
    """
    spread = cells.select(
        *keys, "i", "j", "size", F.inline(_block_offsets())
    ).select(
        *keys,
        (F.col("i") + F.col("di")).alias("i"),
        (F.col("j") + F.col("dj")).alias("j"),
        F.when(F.col("own"), F.col("size")).alias("own_size"),
        F.when(F.col("inner"), F.col("size")).otherwise(F.lit(0)).alias("inner_size"),
        F.col("size").alias("block_size"),
    )
    return (
        spread.groupBy(*keys, "i", "j")
        .agg(
            F.sum("own_size").alias("size"),
            F.sum("inner_size").alias("n3"),
            F.sum("block_size").alias("n7"),
        )
        .filter(F.col("size").isNotNull())
    )


def status_column(min_neighbors, n3: str = "n3", n7: str = "n7"):
    """Cell status from block totals for threshold ``min_neighbors``."""
    m = F.lit(min_neighbors) if isinstance(min_neighbors, int) else min_neighbors
    return (
        F.when(F.col(n7) <= m, F.lit(STATUS_SURE))
        .when(F.col(n3) <= m, F.lit(STATUS_UNCERTAIN))
        .otherwise(F.lit(STATUS_INLIER))
    )


def classify_cells(neighborhoods: DataFrame, min_neighbors: int) -> DataFrame:
    """Add ``status`` to cell neighbourhoods."""
    check_threshold("min_neighbors", min_neighbors)
    return neighborhoods.withColumn("status", status_column(min_neighbors))


def classify_points(points: DataFrame, radius: float, min_neighbors: int,
                    rule: str = "shift", keys: Sequence[str] = (),
                    x: str = "x", y: str = "y") -> DataFrame:
    """Every point with its cell ``i, j``, the cell's ``n3, n7`` and ``status``.

    The points are joined back to their cells on the cell key. The cell table
    is one row per non-empty cell, so adaptive execution can broadcast it when
    it is small; otherwise the join is a shuffle on the cell key, and a crowded
    cell is split by adaptive skew handling.
    """
    check_threshold("min_neighbors", min_neighbors)
    cells = cell_counts(points, radius, rule, keys, x, y)
    hoods = classify_cells(cell_neighborhoods(cells, keys), min_neighbors)
    located = assign_cells(points, radius, rule, x, y)
    return located.join(
        hoods.select(*keys, "i", "j", "n3", "n7", "status"), [*keys, "i", "j"]
    )


def approx_outlier_summary(neighborhoods: DataFrame, min_neighbors: int,
                           keys: Sequence[str] = ()) -> DataFrame:
    """``keys..., n_sure, n_uncertain``: points (not cells) in each class.

    Without keys the result is one row, with zeros when no point qualifies.
    """
    check_threshold("min_neighbors", min_neighbors)
    status = status_column(min_neighbors)
    aggs = [
        F.coalesce(F.sum(F.when(status == STATUS_SURE, F.col("size"))), F.lit(0))
        .cast("long").alias("n_sure"),
        F.coalesce(F.sum(F.when(status == STATUS_UNCERTAIN, F.col("size"))), F.lit(0))
        .cast("long").alias("n_uncertain"),
    ]
    if keys:
        return neighborhoods.groupBy(*keys).agg(*aggs)
    return neighborhoods.agg(*aggs)


def ranked(df: DataFrame, order: Sequence, k: int, keys: Sequence[str] = (),
           rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (per ``keys`` group) with a 1-based rank.

    Without keys this is a bounded top-k (``TakeOrderedAndProject``) followed
    by numbering the ``k`` survivors. With keys, the rank filter over a window
    lets Spark keep only ``k`` rows per group in each task before the shuffle.
    """
    check_threshold("k", k)
    if not keys:
        top = df.orderBy(*order).limit(k)
        w = Window.orderBy(*order)
        return top.withColumn(rank_col, F.row_number().over(w))
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def smallest_cells(cells: DataFrame, k: int, keys: Sequence[str] = ()) -> DataFrame:
    """The ``k`` least-populated non-empty cells, ties by ``(i, j)``."""
    return ranked(cells, [F.col("size").asc(), F.col("i").asc(), F.col("j").asc()], k, keys)


def densest_cells(cells: DataFrame, k: int, keys: Sequence[str] = ()) -> DataFrame:
    """The ``k`` most crowded cells, ties by ``(i, j)``."""
    return ranked(cells, [F.col("size").desc(), F.col("i").asc(), F.col("j").asc()], k, keys)
