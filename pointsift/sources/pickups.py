"""Ride pickup deliveries: deduplication, current state and clean points.

The raw feed carries redelivered copies (rows equal in every column) and
corrections (a later row for the same ``pickup_id`` with a new position).
The current state of a pickup is its row with the latest ``received_at``;
its point is that row's ``(lat, lon)`` when both are finite.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointsift.functions.cells import is_finite

PICKUP_COLUMNS = ("pickup_id", "ts", "received_at", "lat", "lon", "base")


def read_pickups(spark: SparkSession, path: str) -> DataFrame:
    """Raw pickup rows from a Parquet path."""
    return spark.read.parquet(path).select(*PICKUP_COLUMNS)


def dedup_pickups(pickups: DataFrame) -> DataFrame:
    """Collapse rows equal in every column; corrections stay as versions.

    Spark's grouping treats nulls as equal and NaN as equal to NaN, which is
    the equality a redelivered copy needs. The aggregation combines copies on
    the map side before the shuffle, so a heavily redelivered pickup never
    concentrates in one task.
    """
    return pickups.select(*PICKUP_COLUMNS).dropDuplicates()


def latest_pickups(pickups: DataFrame, order_col: str = "received_at",
                   earliest: bool = False) -> DataFrame:
    """One row per ``pickup_id``: its latest (or earliest) delivery.

    Rows equal in ``pickup_id`` and ``received_at`` are copies, so the pick is
    deterministic. The rank-1 filter over a window lets Spark apply a
    per-partition group limit before the shuffle, so each task ships at most
    one row per pickup.
    """
    order = F.col(order_col).asc() if earliest else F.col(order_col).desc()
    w = Window.partitionBy("pickup_id").orderBy(order)
    return (
        pickups.select(*PICKUP_COLUMNS)
        .withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def valid_position(lat: str = "lat", lon: str = "lon") -> Column:
    """True when both coordinates are finite (not null, NaN or infinite)."""
    return is_finite(lat) & is_finite(lon)


def normalise_base(base: Column | str) -> Column:
    """Base code trimmed of spaces and upper-cased; null or empty becomes null."""
    c = F.col(base) if isinstance(base, str) else base
    cleaned = F.upper(F.trim(c))
    return F.when(cleaned == "", F.lit(None).cast("string")).otherwise(cleaned)


def clean_pickups(pickups: DataFrame) -> DataFrame:
    """Current row of every pickup with a finite position and a clean base."""
    latest = latest_pickups(pickups)
    return latest.filter(valid_position()).withColumn("base", normalise_base("base"))


def rejected_pickups(pickups: DataFrame) -> DataFrame:
    """Current rows of pickups dropped for a missing or non-finite position."""
    latest = latest_pickups(pickups)
    reason = (
        F.when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("null"))
        .when(F.isnan("lat") | F.isnan("lon"), F.lit("nan"))
        .otherwise(F.lit("infinite"))
    )
    return latest.filter(~valid_position()).withColumn("reason", reason)


def pickup_points(pickups: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Points ``id, x, y`` (plus ``keep`` columns) of the current pickups.

    ``id`` is ``pickup_id``, ``x`` is latitude and ``y`` is longitude.
    """
    clean = clean_pickups(pickups)
    return clean.select(
        F.col("pickup_id").alias("id"),
        F.col("lat").alias("x"),
        F.col("lon").alias("y"),
        *keep,
    )
