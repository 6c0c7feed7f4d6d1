"""Outlier jobs over a point set: exact search, grid approximation, reports.

Every function takes a DataFrame of points with an ``id`` and coordinates
``x, y`` and optional ``keys`` that split it into independent point sets
(one per file, per day, ...). Results are DataFrames; nothing input-sized is
collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsift.operators import grid
from pointsift.operators.neighbors import neighbor_counts
from pointsift.operators.recounts import located, neighbor_pairs, surroundings
from pointsift.session import saved


def exact_outliers(points: DataFrame, radius: float, min_neighbors: int,
                   keys: Sequence[str] = (), carry: Sequence[str] = ()) -> DataFrame:
    """Points with fewer than ``min_neighbors`` neighbours: ``keys, id, x, y, neighbors``."""
    grid.check_threshold("min_neighbors", min_neighbors)
    counts = neighbor_counts(points, radius, cap=min_neighbors, keys=keys, carry=carry)
    return counts.filter(F.col("neighbors") < min_neighbors)


def exact_outlier_count(points: DataFrame, radius: float, min_neighbors: int,
                        keys: Sequence[str] = ()) -> DataFrame:
    """``keys..., n_outliers``; one row with 0 when there are no keys and no outliers."""
    outliers = exact_outliers(points, radius, min_neighbors, keys)
    if keys:
        return outliers.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_outliers"))
    return outliers.agg(F.count(F.lit(1)).alias("n_outliers"))


def top_outliers(points: DataFrame, radius: float, min_neighbors: int, k: int,
                 keys: Sequence[str] = (), order_id: str = "id",
                 carry: Sequence[str] = ()) -> DataFrame:
    """The ``k`` outliers with the fewest neighbours (ties by ``order_id``), ranked."""
    outliers = exact_outliers(points, radius, min_neighbors, keys, carry)
    return grid.ranked(
        outliers, [F.col("neighbors").asc(), F.col(order_id).asc()], k, keys
    )


def point_status(points: DataFrame, radius: float, min_neighbors: int,
                 rule: str = "shift", keys: Sequence[str] = ()) -> DataFrame:
    """Every point with its grid ``status`` (and cell ``i, j``, ``n3``, ``n7``)."""
    return grid.classify_points(points, radius, min_neighbors, rule, keys)


def grid_summary(points: DataFrame, radius: float, min_neighbors: int,
                 rule: str = "shift", keys: Sequence[str] = ()) -> DataFrame:
    """``keys..., n_sure, n_uncertain`` from the cell histogram alone."""
    cells = grid.cell_counts(points, radius, rule, keys)
    return grid.approx_outlier_summary(grid.cell_neighborhoods(cells, keys), min_neighbors, keys)


@dataclass
class OutlierReport:
    """Result of the combined outlier job."""

    summary: DataFrame
    top_outliers: DataFrame
    smallest_cells: DataFrame


def outlier_report(points: DataFrame, radius: float, min_neighbors: int, k: int,
                   exact_limit: int | None = None, rule: str = "shift",
                   keys: Sequence[str] = (), order_id: str = "id") -> OutlierReport:
    """Point count, exact outliers under a size limit, and the grid summary.

    The exact search runs only for point sets with fewer than ``exact_limit``
    points (``None`` means no limit); larger sets get a null ``n_outliers``
    and no top-outlier rows. Sets too large are removed with a semi-join before
    the search, so they cost nothing there.
    """
    grid.check_threshold("min_neighbors", min_neighbors)
    grid.check_threshold("k", k)
    keys = list(keys)
    sizes = (
        points.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_points"))
        if keys
        else points.agg(F.count(F.lit(1)).alias("n_points"))
    )
    if exact_limit is None:
        eligible_points = points
    elif keys:
        small = sizes.filter(F.col("n_points") < exact_limit).select(*keys)
        eligible_points = points.join(small, keys, "left_semi")
    else:
        eligible_points = points if points.count() < exact_limit else points.limit(0)

    carry = (order_id,) if order_id != "id" else ()
    # Stored, as the summary and the list of the top outliers both read them.
    outliers = saved(exact_outliers(eligible_points, radius, min_neighbors, keys, carry), "outlier_report")
    if keys:
        counted = outliers.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_found"))
        searched = sizes.filter(
            F.lit(exact_limit is None) | (F.col("n_points") < F.lit(exact_limit or 0))
        ).select(*keys)
        n_outliers = searched.join(counted, keys, "left").select(
            *keys, F.coalesce("n_found", F.lit(0)).cast("long").alias("n_outliers")
        )
        approx = grid_summary(points, radius, min_neighbors, rule, keys)
        summary = (
            sizes.join(n_outliers, keys, "left")
            .join(approx, keys, "left")
            .select(*keys, "n_points", "n_outliers", "n_sure", "n_uncertain")
        )
    else:
        searched = exact_limit is None or eligible_points is points
        n_out = outliers.agg(F.count(F.lit(1)).alias("n_outliers"))
        if not searched:
            n_out = n_out.select(F.lit(None).cast("long").alias("n_outliers"))
        approx = grid_summary(points, radius, min_neighbors, rule)
        summary = sizes.crossJoin(n_out).crossJoin(approx).select(
            F.col("n_points").cast("long"), F.col("n_outliers").cast("long"),
            "n_sure", "n_uncertain",
        )
    top = grid.ranked(outliers, [F.col("neighbors").asc(), F.col(order_id).asc()], k, keys)
    cells = grid.smallest_cells(grid.cell_counts(points, radius, rule, keys), k, keys)
    return OutlierReport(summary=summary, top_outliers=top, smallest_cells=cells)


def status_agreement(points: DataFrame, radius: float, min_neighbors: int,
                     rule: str = "shift") -> DataFrame:
    """``status, is_outlier, n_points``: grid status against the exact test."""
    status = point_status(points, radius, min_neighbors, rule).select("id", "status")
    counts = neighbor_counts(points, radius, cap=min_neighbors).select("id", "neighbors")
    return (
        status.join(counts, "id")
        .groupBy("status", (F.col("neighbors") < min_neighbors).alias("is_outlier"))
        .agg(F.count(F.lit(1)).alias("n_points"))
    )


def resolve_uncertain(points: DataFrame, radius: float, min_neighbors: int,
                      rule: str = "shift") -> DataFrame:
    """``id, neighbors, is_outlier`` for the grid's uncertain points only.

    Only the uncertain points probe; the rest of the points serve as targets,
    so the pair step touches the uncertain points and their surroundings.
    """
    status = point_status(points, radius, min_neighbors, rule)
    uncertain = status.filter(F.col("status") == grid.STATUS_UNCERTAIN).select("id", "x", "y")
    counts = neighbor_counts(points, radius, cap=min_neighbors + 1, probes=uncertain)
    return counts.select(
        "id", "neighbors", (F.col("neighbors") < min_neighbors).alias("is_outlier")
    )


def min_neighbors_sweep(points: DataFrame, radius: float, thresholds: Sequence[int],
                        rule: str = "shift") -> DataFrame:
    """``m, n_outliers, n_sure, n_uncertain`` for every threshold ``m``.

    One exact search with the cap at the largest threshold answers every
    threshold, and one cell-neighbourhood table answers every grid question.
    """
    thresholds = sorted(set(int(m) for m in thresholds))
    for m in thresholds:
        grid.check_threshold("min_neighbors", m)
    top = max(thresholds)
    ms = F.array(*[F.lit(m) for m in thresholds])
    counts = neighbor_counts(points, radius, cap=top).groupBy("neighbors").agg(F.count(F.lit(1)).alias("n"))
    n_outliers = (
        counts.select(F.explode(ms).alias("m"), "neighbors", "n")
        .groupBy("m")
        .agg(F.sum(F.when(F.col("neighbors") < F.col("m"), F.col("n")).otherwise(0)).cast("long").alias("n_outliers"))
    )
    hoods = grid.cell_neighborhoods(grid.cell_counts(points, radius, rule))
    approx = (
        hoods.select(F.explode(ms).alias("m"), "size", "n3", "n7")
        .groupBy("m")
        .agg(
            F.sum(F.when(F.col("n7") <= F.col("m"), F.col("size")).otherwise(0)).cast("long").alias("n_sure"),
            F.sum(
                F.when((F.col("n7") > F.col("m")) & (F.col("n3") <= F.col("m")), F.col("size")).otherwise(0)
            ).cast("long").alias("n_uncertain"),
        )
    )
    grid_m = points.sparkSession.createDataFrame([(m,) for m in thresholds], "m int")
    return (
        grid_m.join(n_outliers, "m", "left")
        .join(approx, "m", "left")
        .select(
            F.col("m").cast("int"),
            F.coalesce("n_outliers", F.lit(0)).cast("long").alias("n_outliers"),
            F.coalesce("n_sure", F.lit(0)).cast("long").alias("n_sure"),
            F.coalesce("n_uncertain", F.lit(0)).cast("long").alias("n_uncertain"),
        )
    )


def isolated_from_past(points: DataFrame, radius: float, min_neighbors: int, days: int) -> DataFrame:
    """``id, day, neighbors`` of the points with few neighbours in the ``days`` days before their ``day``.

    Points of the same day or of later days do not count. The first ``days``
    days have no complete past and are not judged. Where a cell had enough
    points in the days before, its points are settled; only the others are
    compared, with the points close to them.
    """
    places = located(saved(points.select("id", "x", "y", "day"), "past"), radius)
    sizes = saved(places.groupBy("a", "b", "day").agg(F.count("*").alias("size")), "past")

    def remembered(rows: DataFrame) -> DataFrame:
        """``rows`` once for every day whose past they belong to."""
        later = rows.withColumn("later", F.explode(F.sequence(F.lit(1), F.lit(days))))
        return later.withColumn("day", F.date_add("day", F.col("later"))).drop("later")

    cell = ["a", "b", "day"]
    past = saved(remembered(sizes).groupBy(*cell).agg(F.sum("size").alias("past")), "past")
    judged = sizes.crossJoin(sizes.agg(F.min("day").alias("first"))).where(F.col("day") >= F.date_add("first", days))
    few = saved(judged.join(past, cell, "left").where(F.coalesce("past", F.lit(0)) < min_neighbors).select(*cell), "past")
    near = saved(past.join(surroundings(few, radius, "day"), cell, "left_semi").select(*cell), "past")
    asked = saved(places.join(few, cell, "left_semi"), "past")
    pairs = neighbor_pairs(asked, remembered(places).join(near, cell, "left_semi"), radius, "day")
    counts = asked.select("id", "day").join(pairs.groupBy("id", "day").agg(F.count("*").alias("neighbors")), ["id", "day"], "left")
    return counts.select("id", "day", F.coalesce("neighbors", F.lit(0)).alias("neighbors")).where(F.col("neighbors") < min_neighbors)


def outlier_neighbor_histogram(points: DataFrame, radius: float, min_neighbors: int) -> DataFrame:
    """``neighbors, n_points`` over the exact outliers."""
    return (
        exact_outliers(points, radius, min_neighbors)
        .groupBy("neighbors")
        .agg(F.count(F.lit(1)).alias("n_points"))
    )
