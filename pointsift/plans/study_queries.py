"""Analyses built on the exact search: peeling, radius choice, estimates, fits.

Each named query takes a session and the folder holding the input tables.
The point set is the current, valid pickups (``id, x, y``).
"""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsift.operators import grid
from pointsift.operators.neighbors import neighbor_counts
from pointsift.operators.recounts import counted, counts_outside_crowds, neighbor_pairs, outside_crowds
from pointsift.plans.storage import write_table
from pointsift.session import run_folder, saved, table_path
from pointsift.sources import pickups as src
from pointsift.sources import runs as rs

RADIUS = 0.02
MIN_NEIGHBORS = 10


def _points(spark: SparkSession, base_dir: str) -> DataFrame:
    return src.pickup_points(src.read_pickups(spark, table_path(base_dir, "pickups")))


# -- peeling -------------------------------------------------------------------

def peel_outliers(spark: SparkSession, points: DataFrame, radius: float,
                  min_neighbors: int, work_dir: str) -> DataFrame:
    """``id, round``: the round in which each point is removed as an outlier.

    Points of crowded cells have enough neighbours in their own cell. They are
    never removed, so these cells stay crowded and their points count in every
    round. All other points are counted once, with the pairs among them; a
    round then takes the removed ones off their neighbours' counts. Each
    round's counts and removals are written under ``work_dir``, which cuts the
    lineage so the plan does not grow with the number of rounds.
    """
    grid.check_threshold("min_neighbors", min_neighbors)
    near = outside_crowds(saved(points.select("id", "x", "y"), "peeling"), radius, min_neighbors)
    loose = near.where("open")
    links = saved(neighbor_pairs(loose, loose, radius), "peeling")
    removed_path = f"{work_dir}/removed"
    write_table(counted(loose, near, radius), f"{work_dir}/remaining/r=0")
    rnd = 1
    while True:
        remaining = spark.read.parquet(f"{work_dir}/remaining/r={rnd - 1}")
        outlying = F.col("neighbors") < min_neighbors
        write_table(remaining.where(outlying).select("id", F.lit(rnd).alias("round")), f"{removed_path}/r={rnd}")
        removed = spark.read.parquet(f"{removed_path}/r={rnd}")
        if removed.isEmpty():
            break
        lost = links.join(removed.select(F.col("id").alias("other")), "other").groupBy("id").agg(F.count("*").alias("lost"))
        survivors = remaining.where(~outlying).join(lost, "id", "left")
        write_table(survivors.select("id", (F.col("neighbors") - F.coalesce("lost", F.lit(0))).alias("neighbors")), f"{work_dir}/remaining/r={rnd}")
        rnd += 1
    return spark.read.parquet(removed_path).select("id", F.col("round").cast("int"))


def outlier_peeling(spark: SparkSession, base_dir: str) -> DataFrame:
    """``id, round`` for every point peeled off as an outlier (D = 0.02, M = 10)."""
    return peel_outliers(spark, _points(spark, base_dir), RADIUS, MIN_NEIGHBORS,
                         run_folder(spark, "outlier_peeling"))


# -- radius for a budget -------------------------------------------------------

LADDER_STEPS = 40


def ladder_radius(k: int) -> float:
    """Radius of ladder step ``k``: ``0.001 * 2^(k/4)``."""
    return 0.001 * 2 ** (k / 4)


def radius_for_budget(points: DataFrame, min_neighbors: int, share: float = 0.01,
                      steps: int = LADDER_STEPS) -> DataFrame:
    """``k, radius, n_outliers, n_points``: smallest ladder step within the budget.

    Outlier counts never grow with the radius, so a binary search over the
    ladder needs about ``log2(steps)`` exact searches instead of one per step.
    """
    spark = points.sparkSession
    # Every ladder step reads the same points.
    cached = saved(points.select("id", "x", "y"), "radius_ladder")
    n_points = cached.count()
    budget = math.floor(share * n_points)
    memo: dict[int, int] = {}

    def outliers_at(k: int) -> int:
        if k not in memo:
            near = outside_crowds(cached, ladder_radius(k), min_neighbors)
            counts = counted(near.where("open"), near, ladder_radius(k))
            memo[k] = counts.filter(F.col("neighbors") < min_neighbors).count()
        return memo[k]

    lo, hi = 0, steps
    if outliers_at(hi) > budget:
        found = None
    else:
        while lo < hi:
            mid = (lo + hi) // 2
            if outliers_at(mid) <= budget:
                hi = mid
            else:
                lo = mid + 1
        found = lo
    row = (
        (found, ladder_radius(found), memo[found], n_points) if found is not None
        else (None, None, None, n_points)
    )
    return spark.createDataFrame([row], "k int, radius double, n_outliers long, n_points long")


def radius_for_outlier_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smallest ladder radius whose outliers fit in 1% of the points (M = 10)."""
    return radius_for_budget(_points(spark, base_dir), MIN_NEIGHBORS)


# -- estimates ---------------------------------------------------------------

def _drawn(seed: int, rate: float) -> Column:
    """Whether a point is in the sample: a fixed property of its id, so that every evaluation draws the same points."""
    return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 30)) < F.lit(int(rate * (1 << 30)))


def sampled_outlier_share(points: DataFrame, radius: float, min_neighbors: int,
                          seed: int | None = None, z: float = 3.5) -> DataFrame:
    """``fraction_est``: share of exact outliers, testing only a sample.

    The grid settles most points exactly: sure points are outliers and
    inliers are not. Only uncertain points need the exact test, and only a
    Bernoulli sample of them is tested. The sampling rate is chosen so that
    ``z`` standard errors of the estimated count stay within ``10%`` of the
    sure count plus ``0.1%`` of all points -- a lower bound on the allowed
    error, since the true share is at least the sure share.
    """
    status = grid.classify_points(points, radius, min_neighbors).select("id", "x", "y", "status")
    totals = status.groupBy().agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("status") == grid.STATUS_SURE, 1).otherwise(0)).alias("sure"),
        F.sum(F.when(F.col("status") == grid.STATUS_UNCERTAIN, 1).otherwise(0)).alias("unc"),
    ).first()
    n, sure, unc = int(totals["n"]), int(totals["sure"] or 0), int(totals["unc"] or 0)
    if n == 0:
        return points.sparkSession.createDataFrame([(0.0,)], "fraction_est double")
    allowed = 0.1 * sure + 0.001 * n
    rate = 1.0 if unc == 0 else min(1.0, 1.0 / (1.0 + (allowed / z) ** 2 / unc))
    seed = random.randrange(1 << 30) if seed is None else seed
    uncertain = status.filter(F.col("status") == grid.STATUS_UNCERTAIN).select("id", "x", "y")
    sample = uncertain if rate >= 1.0 else uncertain.filter(_drawn(seed, rate))
    counts = neighbor_counts(points, radius, cap=min_neighbors, probes=sample)
    found = counts.filter(F.col("neighbors") < min_neighbors).count()
    estimate = (sure + found / rate) / n
    return points.sparkSession.createDataFrame([(float(estimate),)], "fraction_est double")


def sampled_outlier_fraction(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row ``fraction_est`` of exact outliers (D = 0.02, M = 10)."""
    return sampled_outlier_share(_points(spark, base_dir), RADIUS, MIN_NEIGHBORS)


QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def neighbor_count_quantiles(points: DataFrame, radius: float,
                             quantiles=QUANTILES, rank_error: float = 0.008,
                             failure: float = 0.005, seed: int | None = None) -> DataFrame:
    """``q, value``: quantiles of the uncapped neighbour count.

    Exact counts are computed for a uniform sample of probe points (all other
    points still count as neighbours). By the Dvoretzky-Kiefer-Wolfowitz
    bound, ``ln(2/failure) / (2 * rank_error^2)`` probes keep every sample
    quantile within ``rank_error`` in rank with probability ``1 - failure``.
    Points are drawn at the rate that gives half as many again.
    """
    spark = points.sparkSession
    needed = math.ceil(math.log(2 / failure) / (2 * rank_error ** 2))
    n = points.count()
    seed = random.randrange(1 << 30) if seed is None else seed
    probes = points.filter(_drawn(seed, min(1.0, 1.5 * needed / max(n, 1))))
    counts = neighbor_counts(points, radius, probes=probes)
    qs = list(quantiles)
    row = counts.agg(
        F.percentile_approx("neighbors", qs, 100000).alias("v")
    ).first()
    values = row["v"] or [None] * len(qs)
    return spark.createDataFrame(
        [(float(q), None if v is None else int(v)) for q, v in zip(qs, values)], "q double, value long"
    )


def approx_neighbor_count_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """``q, value`` for the neighbour-count quantiles of the pickup points (D = 0.02)."""
    return neighbor_count_quantiles(_points(spark, base_dir), RADIUS)


# -- fitting to reviews ------------------------------------------------------

def latest_labels(reviews: DataFrame) -> DataFrame:
    """``id, label`` of each reviewed pickup: the label of its latest review."""
    return (
        reviews.groupBy("pickup_id")
        .agg(F.max_by("label", "reviewed_at").alias("label"))
        .select(F.col("pickup_id").alias("id"), "label")
    )


def fit_runs(points: DataFrame, labels: DataFrame, runs: DataFrame) -> DataFrame:
    """``run_id, precision, recall, f1, chosen`` for candidate runs.

    Only reviewed points are probed; runs sharing a radius share one search
    capped at their largest threshold.
    """
    spark = points.sparkSession
    candidates = (
        rs.valid_runs(runs).filter(F.col("target") == rs.PICKUP_TARGET)
        .select("run_id", "radius", "min_neighbors").collect()
    )
    # Every radius reads the same points.
    points = saved(points.select("id", "x", "y"), "fit")
    reviewed = saved(points.join(labels, "id"), "fit")
    rows = []
    by_radius: dict[float, list] = {}
    for r in candidates:
        by_radius.setdefault(float(r["radius"]), []).append(r)
    for radius, group in sorted(by_radius.items()):
        cap = max(int(r["min_neighbors"]) for r in group)
        few = counts_outside_crowds(reviewed, points, radius, cap)
        counts = reviewed.join(few, "id", "left").select("label", F.coalesce("neighbors", F.lit(cap)).alias("neighbors"))
        aggs = []
        for r in group:
            m = int(r["min_neighbors"])
            pred = F.col("neighbors") < m
            pos = F.col("label") == 1
            aggs += [
                F.sum(F.when(pred & pos, 1).otherwise(0)).alias(f"tp{m}"),
                F.sum(F.when(pred & ~pos, 1).otherwise(0)).alias(f"fp{m}"),
                F.sum(F.when(~pred & pos, 1).otherwise(0)).alias(f"fn{m}"),
            ]
        got = counts.agg(*aggs).first()
        for r in group:
            m = int(r["min_neighbors"])
            tp, fp, fn = (int(got[f"{c}{m}"] or 0) for c in ("tp", "fp", "fn"))
            precision = tp / (tp + fp) if tp + fp else None
            recall = tp / (tp + fn) if tp + fn else None
            f1 = 2 * tp / (2 * tp + fp + fn) if tp else 0.0
            rows.append((int(r["run_id"]), precision, recall, float(f1)))
    best = min(rows, key=lambda t: (-t[3], t[0]))[0] if rows else None
    return spark.createDataFrame(
        [(*t, t[0] == best) for t in rows],
        "run_id long, precision double, recall double, f1 double, chosen boolean",
    )


def fit_outlier_params(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall and F1 of each valid pickup run against review labels."""
    reviews = spark.read.parquet(table_path(base_dir, "pickup_reviews"))
    runs = rs.read_runs(spark, table_path(base_dir, "outlier_runs"))
    return fit_runs(_points(spark, base_dir), latest_labels(reviews), runs)


FEATURE_RADII = (0.005, 0.02, 0.1)


def neighbourhood_features(points: DataFrame) -> DataFrame:
    """``id, f_*``: points in the cells around each point at several radii, and its grid status."""
    feats = points.select("id")
    for i, radius in enumerate(FEATURE_RADII):
        found = grid.classify_points(points, radius, MIN_NEIGHBORS).select(
            "id",
            (F.col("status") == grid.STATUS_SURE).cast("double").alias(f"f_sure_{i}"),
            (F.col("status") == grid.STATUS_UNCERTAIN).cast("double").alias(f"f_uncertain_{i}"),
            F.log1p("n3").alias(f"f_n3_{i}"),
            F.log1p("n7").alias(f"f_n7_{i}"),
        )
        feats = feats.join(found, "id")
    return feats


def anomaly_scores(points: DataFrame, labels: DataFrame) -> DataFrame:
    """``id, probability``: logistic regression on neighbourhood features.

    The model is trained on the reviewed points (latest label) and scores
    every point; training and scoring both run on the executors.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    feats = neighbourhood_features(points).cache()
    cols = [c for c in feats.columns if c.startswith("f_")]
    assembled = VectorAssembler(inputCols=cols, outputCol="features").transform(feats)
    train = assembled.join(labels, "id").withColumn("label", F.col("label").cast("double"))
    model = LogisticRegression(maxIter=50, regParam=0.01).fit(train)
    scored = model.transform(assembled)
    return scored.select("id", vector_to_array("probability")[1].alias("probability"))


def anomaly_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """``id, probability`` of being anomalous for every pickup point."""
    reviews = spark.read.parquet(table_path(base_dir, "pickup_reviews"))
    return anomaly_scores(_points(spark, base_dir), latest_labels(reviews))
