"""Named outlier queries over d-dimensional sensor readings (``feature_points``).

Each dataset is its own point set in its own dimension; neighbours are other
usable readings of the same dataset at squared Euclidean distance ``< D^2``.
Defaults: ``D = 0.6``, ``M = 5``, ``K = 10``. Each function takes a session and
the folder holding ``feature_points.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsift.operators import grid
from pointsift.operators import neighbors as nb
from pointsift.session import table_path
from pointsift.sources import features as fs

RADIUS = 0.6
MIN_NEIGHBORS = 5
TOP_K = 10
DATASET = ("dataset",)


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return fs.read_features(spark, table_path(base_dir, "feature_points"))


def _valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return fs.valid_readings(_readings(spark, base_dir))


def nd_outliers(readings: DataFrame, radius: float, min_neighbors: int) -> DataFrame:
    """``dataset, point_id, neighbors`` of the readings with too few neighbours."""
    counts = nb.neighbor_counts_nd(
        readings, radius, cap=min_neighbors, keys=DATASET, id_col="point_id"
    )
    return counts.filter(F.col("neighbors") < min_neighbors)


def exact_outliers_nd(spark: SparkSession, base_dir: str) -> DataFrame:
    """``dataset, point_id, neighbors`` of every outlying reading."""
    return nd_outliers(_valid(spark, base_dir), RADIUS, MIN_NEIGHBORS)


def top_outliers_nd(spark: SparkSession, base_dir: str) -> DataFrame:
    """``dataset, rank, point_id, neighbors``: the ``K`` most isolated per dataset."""
    found = nd_outliers(_valid(spark, base_dir), RADIUS, MIN_NEIGHBORS)
    return grid.ranked(
        found, [F.col("neighbors").asc(), F.col("point_id").asc()], TOP_K, keys=DATASET
    ).select("dataset", "rank", "point_id", "neighbors")


def neighbor_counts_nd(spark: SparkSession, base_dir: str) -> DataFrame:
    """``dataset, point_id, neighbors``: full neighbour counts of usable readings."""
    return nb.neighbor_counts_nd(_valid(spark, base_dir), RADIUS, keys=DATASET, id_col="point_id")


def outlier_report_per_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """``dataset, n_rows, n_rejected, n_points, n_outliers`` for every dataset present."""
    readings = _readings(spark, base_dir)
    ok = fs.reading_is_valid()
    rows = readings.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(ok, 0).otherwise(1)).cast("long").alias("n_rejected"),
        F.sum(F.when(ok, 1).otherwise(0)).cast("long").alias("n_points"),
    )
    found = nd_outliers(fs.valid_readings(readings), RADIUS, MIN_NEIGHBORS)
    n_out = found.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_outliers"))
    return rows.join(n_out, "dataset", "left").select(
        "dataset", "n_rows", "n_rejected", "n_points",
        F.coalesce("n_outliers", F.lit(0)).cast("long").alias("n_outliers"),
    )


def grid_rule_disagreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """``id, status_shift, status_truncate`` for planar readings whose status differs."""
    points = fs.planar_readings(_readings(spark, base_dir), "vibe_a")
    shift = grid.classify_points(points, RADIUS, MIN_NEIGHBORS, "shift").select(
        "id", F.col("status").alias("status_shift")
    )
    trunc = grid.classify_points(points, RADIUS, MIN_NEIGHBORS, "truncate").select(
        "id", F.col("status").alias("status_truncate")
    )
    return shift.join(trunc, "id").filter(F.col("status_shift") != F.col("status_truncate"))
