"""Named outlier queries over the ride ``pickups`` table.

Each function takes a session and the folder holding ``pickups.parquet``
(and, where needed, ``pickup_reviews.parquet`` or ``outlier_runs.parquet``)
and returns a DataFrame. The point set is the current row of every pickup
with a finite position: ``id = pickup_id, x = lat, y = lon``.

Defaults follow the ride-data job: radius ``D = 0.02`` degrees, threshold
``M = 10`` and ``K = 5`` listed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsift.operators import grid
from pointsift.operators.isolation import kth_neighbor_distances
from pointsift.operators.neighbors import neighbor_counts
from pointsift.operators.zones import dense_zones
from pointsift.plans import outliers
from pointsift.session import table_path
from pointsift.sources import pickups as src

RADIUS = 0.02
MIN_NEIGHBORS = 10
TOP_K = 5
EXACT_LIMIT = 200_000


def _pickups(spark: SparkSession, base_dir: str) -> DataFrame:
    return src.read_pickups(spark, table_path(base_dir, "pickups"))


def _points(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return src.pickup_points(_pickups(spark, base_dir), keep)


def clean_pickups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current row of every pickup with a finite position and a normalised base."""
    return src.clean_pickups(_pickups(spark, base_dir))


def dedup_pickups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed without redelivered copies; corrections stay as versions."""
    return src.dedup_pickups(_pickups(spark, base_dir))


def current_pickups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest delivery of every pickup, unfiltered (null and NaN positions kept)."""
    return src.latest_pickups(_pickups(spark, base_dir))


def assign_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """``id, i, j`` of every point under the sign-adjusted cell rule."""
    return grid.assign_cells(_points(spark, base_dir), RADIUS, "shift").select("id", "i", "j")


def assign_cells_truncate(spark: SparkSession, base_dir: str) -> DataFrame:
    """``id, i, j`` under the legacy rule that truncates toward zero."""
    return grid.assign_cells(_points(spark, base_dir), RADIUS, "truncate").select("id", "i", "j")


def cell_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram ``i, j, size`` of the non-empty cells."""
    return grid.cell_counts(_points(spark, base_dir), RADIUS)


def cell_neighborhoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """``i, j, size, n3, n7`` for every non-empty cell."""
    return grid.cell_neighborhoods(grid.cell_counts(_points(spark, base_dir), RADIUS))


def classify_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """``i, j, size, status`` for every non-empty cell."""
    hoods = grid.cell_neighborhoods(grid.cell_counts(_points(spark, base_dir), RADIUS))
    return grid.classify_cells(hoods, MIN_NEIGHBORS).select("i", "j", "size", "status")


def classify_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """``id, status`` for every point, from its cell's block totals."""
    return outliers.point_status(_points(spark, base_dir), RADIUS, MIN_NEIGHBORS).select("id", "status")


def approx_outlier_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row ``n_sure, n_uncertain`` under the sign-adjusted rule."""
    return outliers.grid_summary(_points(spark, base_dir), RADIUS, MIN_NEIGHBORS, "shift")


def approx_outlier_summary_truncate(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row ``n_sure, n_uncertain`` under the legacy truncating rule."""
    return outliers.grid_summary(_points(spark, base_dir), RADIUS, MIN_NEIGHBORS, "truncate")


def smallest_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """``rank, i, j, size`` of the ``K`` least-populated cells."""
    cells = grid.cell_counts(_points(spark, base_dir), RADIUS)
    return grid.smallest_cells(cells, TOP_K).select("rank", "i", "j", "size")


def densest_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """``rank, i, j, size, share`` of the ``K`` most crowded cells."""
    points = _points(spark, base_dir)
    cells = grid.cell_counts(points, RADIUS)
    total = cells.agg(F.sum("size").alias("n_points"))
    top = grid.densest_cells(cells, TOP_K)
    return top.crossJoin(total).select(
        "rank", "i", "j", "size", (F.col("size") / F.col("n_points")).alias("share")
    )


def neighbor_counts_capped(spark: SparkSession, base_dir: str) -> DataFrame:
    """``id, neighbors`` capped at ``M + 1``, as the outlier test needs."""
    return neighbor_counts(_points(spark, base_dir), RADIUS, cap=MIN_NEIGHBORS + 1).select(
        "id", "neighbors"
    )


def neighbor_counts_uncapped(spark: SparkSession, base_dir: str) -> DataFrame:
    """``id, neighbors``: the full count for every point, however dense."""
    return neighbor_counts(_points(spark, base_dir), RADIUS).select("id", "neighbors")


def exact_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """``id, x, y, neighbors`` of every point with fewer than ``M`` neighbours."""
    return outliers.exact_outliers(_points(spark, base_dir), RADIUS, MIN_NEIGHBORS).select(
        "id", "x", "y", "neighbors"
    )


def exact_outlier_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row ``n_outliers``."""
    return outliers.exact_outlier_count(_points(spark, base_dir), RADIUS, MIN_NEIGHBORS)


def top_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """``rank, id, x, y, neighbors`` of the ``K`` most isolated outliers."""
    return outliers.top_outliers(_points(spark, base_dir), RADIUS, MIN_NEIGHBORS, TOP_K).select(
        "rank", "id", "x", "y", "neighbors"
    )


def outlier_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row ``n_points, n_outliers, n_sure, n_uncertain``."""
    return outlier_report_job(spark, base_dir).summary


def outlier_report_job(spark: SparkSession, base_dir: str) -> outliers.OutlierReport:
    """The combined job: summary, the ``K`` top outliers and ``K`` smallest cells."""
    return outliers.outlier_report(
        _points(spark, base_dir), RADIUS, MIN_NEIGHBORS, TOP_K, exact_limit=EXACT_LIMIT
    )


def outlier_neighbor_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """``neighbors, n_points`` over the exact outliers."""
    return outliers.outlier_neighbor_histogram(_points(spark, base_dir), RADIUS, MIN_NEIGHBORS)


def uncertain_point_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """``id, neighbors, is_outlier`` for the grid's uncertain points."""
    return outliers.resolve_uncertain(_points(spark, base_dir), RADIUS, MIN_NEIGHBORS)


def approx_exact_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """``status, is_outlier, n_points``: how grid status and exact test agree."""
    return outliers.status_agreement(_points(spark, base_dir), RADIUS, MIN_NEIGHBORS)


def outliers_by_base(spark: SparkSession, base_dir: str) -> DataFrame:
    """``base, n_points, n_outliers, outlier_share`` per dispatch base.

    Neighbours come from all points; the base only groups the result.
    """
    points = _points(spark, base_dir, keep=("base",))
    counts = neighbor_counts(points, RADIUS, cap=MIN_NEIGHBORS, carry=("base",))
    return counts.groupBy("base").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.sum(F.when(F.col("neighbors") < MIN_NEIGHBORS, 1).otherwise(0)).cast("long").alias("n_outliers"),
    ).withColumn("outlier_share", F.col("n_outliers") / F.col("n_points"))


def top_outliers_per_base(spark: SparkSession, base_dir: str) -> DataFrame:
    """``base, rank, id, neighbors``: each base's ``K`` most isolated outliers."""
    points = _points(spark, base_dir, keep=("base",))
    found = outliers.exact_outliers(points, RADIUS, MIN_NEIGHBORS, carry=("base",))
    return grid.ranked(
        found, [F.col("neighbors").asc(), F.col("id").asc()], TOP_K, keys=("base",)
    ).select("base", "rank", "id", "neighbors")


def outlier_report_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """``day, n_points, n_outliers, n_sure, n_uncertain``; each day is its own point set."""
    points = _points(spark, base_dir, keep=("ts",)).withColumn("day", F.to_date("ts")).drop("ts")
    report = outliers.outlier_report(
        points, RADIUS, MIN_NEIGHBORS, TOP_K, exact_limit=None, keys=("day",)
    )
    return report.summary


def min_neighbors_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """``m, n_outliers, n_sure, n_uncertain`` for thresholds 1 to 20."""
    return outliers.min_neighbors_sweep(_points(spark, base_dir), RADIUS, range(1, 21))


def pickups_at_new_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """``id, day, neighbors`` of pickups where hardly any pickup was in the seven days before: new demand or wrong positions."""
    points = _points(spark, base_dir, ("ts",)).select("id", "x", "y", F.to_date("ts").alias("day"))
    return outliers.isolated_from_past(points, RADIUS, MIN_NEIGHBORS, 7)


def pickup_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """``id, core, zone``: where demand gathers, and which pickups belong nowhere."""
    return dense_zones(_points(spark, base_dir), RADIUS, MIN_NEIGHBORS)


def tenth_neighbor_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    """``id, kth_distance``: how isolated every pickup is, without choosing a radius first."""
    return kth_neighbor_distances(_points(spark, base_dir), MIN_NEIGHBORS)


def vehicle_fix_neighbors(spark: SparkSession, base_dir: str) -> DataFrame:
    """``id, neighbors``: the full neighbour count of every vehicle position, most of which may share one busy spot."""
    fixes = spark.read.parquet(table_path(base_dir, "vehicle_fixes")).where(src.valid_position())
    points = fixes.select(F.col("fix_id").alias("id"), F.col("lat").alias("x"), F.col("lon").alias("y"))
    return neighbor_counts(points, RADIUS).select("id", "neighbors")
