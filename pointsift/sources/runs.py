"""Submitted outlier-job arguments (``outlier_runs``).

A run names a target point set and the job's parameters. Arguments are
checked before any run starts; the first failing check names the argument.
Comparisons are exact: case and spaces matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsift.sources.features import DATASET_DIMENSIONS

PICKUP_TARGET = "pickups"
TARGETS = (PICKUP_TARGET, *DATASET_DIMENSIONS)
RULES = ("shift", "truncate")


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _failures() -> list[tuple[str, Column]]:
    """Checks in the order they are reported, each true when the argument is bad."""
    radius = F.col("radius")
    return [
        ("target", ~F.coalesce(F.col("target").isin(*TARGETS), F.lit(False))),
        ("radius", ~F.coalesce(
            radius.isNotNull() & ~F.isnan(radius) & (radius > 0) & (radius < F.lit(float("inf"))),
            F.lit(False),
        )),
        ("min_neighbors", ~F.coalesce(F.col("min_neighbors") >= 0, F.lit(False))),
        ("k", ~F.coalesce(F.col("k") >= 0, F.lit(False))),
        ("partitions", ~F.coalesce(F.col("partitions") >= 1, F.lit(False))),
        ("rule", ~F.coalesce(F.col("rule").isin(*RULES), F.lit(False))),
        ("exact_limit", ~F.coalesce(F.col("exact_limit").isNull() | (F.col("exact_limit") >= 0), F.lit(False))),
    ]


def validate_runs(runs: DataFrame) -> DataFrame:
    """``run_id, valid, reason`` where reason names the first bad argument."""
    reason = None
    for name, bad in _failures():
        reason = F.when(bad, F.lit(name)) if reason is None else reason.when(bad, F.lit(name))
    return runs.select(
        "run_id",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


def valid_runs(runs: DataFrame) -> DataFrame:
    """The runs that pass every check, with all their arguments."""
    checked = validate_runs(runs).filter("valid").select("run_id")
    return runs.join(checked, "run_id", "left_semi")
