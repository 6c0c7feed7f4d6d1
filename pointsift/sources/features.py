"""d-dimensional sensor readings (``feature_points``).

A reading is usable when its coordinate array is present, has the length its
dataset prescribes and holds only finite values. Each dataset is its own
point set with its own dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Coordinate count of each sensor dataset.
DATASET_DIMENSIONS = {"press_line_2": 3, "chiller_7": 5, "vibe_a": 2, "spectra_x": 8}


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Raw readings ``point_id, dataset, recorded_at, coords``."""
    return spark.read.parquet(path).select("point_id", "dataset", "recorded_at", "coords")


def expected_dimension(dataset: Column | str) -> Column:
    """Prescribed coordinate count of a dataset; null for an unknown dataset."""
    c = F.col(dataset) if isinstance(dataset, str) else dataset
    mapping = F.create_map(*[x for k, v in DATASET_DIMENSIONS.items() for x in (F.lit(k), F.lit(v))])
    return mapping[c]


def reading_is_valid(coords: str = "coords", dataset: str = "dataset") -> Column:
    """True for a non-null array of the dataset's length with only finite values."""
    arr = F.col(coords)
    finite = F.forall(arr, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return F.coalesce(
        arr.isNotNull() & (F.size(arr) == expected_dimension(dataset)) & finite, F.lit(False)
    )


def valid_readings(readings: DataFrame) -> DataFrame:
    """Usable readings only."""
    return readings.filter(reading_is_valid())


def planar_readings(readings: DataFrame, dataset: str) -> DataFrame:
    """Usable two-value readings of ``dataset`` as points ``id, x, y``.

    Conditions on ``x`` and ``y`` may be tested before the length is, so short
    arrays must give null there and not an error.
    """
    arr = F.col("coords")
    finite = F.forall(arr, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return readings.filter(
        (F.col("dataset") == dataset) & arr.isNotNull() & (F.size(arr) == 2) & finite
    ).select(F.col("point_id").alias("id"), F.get(arr, 0).alias("x"), F.get(arr, 1).alias("y"))
