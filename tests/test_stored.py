"""Stored, incremental and streaming jobs against direct batch answers."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from pointsift.plans import merging, stored_queries, study_queries
from pointsift.plans.outliers import exact_outliers
from pointsift.sources import pickups as src

SCHEMA = "pickup_id long, ts timestamp_ntz, received_at timestamp_ntz, lat double, lon double, base string"


def made_up_feed(n=60, seed=5):
    """A small invented pickup feed over three days with copies and corrections."""
    rng = random.Random(seed)
    start = dt.datetime(2025, 3, 1, 8, 0, 0)
    rows = []
    for pid in range(1, n + 1):
        ts = start + dt.timedelta(hours=rng.randrange(0, 60))
        at = ts + dt.timedelta(minutes=rng.randrange(1, 30))
        lat, lon = rng.uniform(44.0, 44.06), rng.uniform(-69.3, -69.24)
        if pid % 17 == 0:
            lat = None
        rows.append((pid, ts, at, lat, lon, " b01 " if pid % 3 else "B02"))
        if pid % 5 == 0:
            rows.append((pid, ts, at, lat, lon, " b01 " if pid % 3 else "B02"))
        if pid % 7 == 0:
            rows.append((pid, ts, at + dt.timedelta(days=1), lat and lat + 0.03, lon, "B03"))
    return rows


def feed(spark, scratch_dir):
    path = os.path.join(scratch_dir, "pickups.parquet")
    spark.createDataFrame(made_up_feed(), SCHEMA).coalesce(1).write.parquet(path)
    return path, spark.read.parquet(path)


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_merges_match_batch_and_resume(spark, scratch_dir):
    _, raw = feed(spark, scratch_dir)
    root = os.path.join(scratch_dir, "merge")
    settings = merging.MergeSettings(radius=0.02, min_neighbors=3, keep_histogram=True, keep_outliers=True)
    first_day = raw.filter(F.to_date("received_at") == F.lit(dt.date(2025, 3, 1)))
    merging.merge_daily(spark, first_day, root, settings)          # stopped after one day
    merger = merging.merge_daily(spark, raw, root, settings)        # resumed
    current = src.latest_pickups(raw)
    assert rows(merger.current_state(), ["pickup_id", "received_at"]) == rows(current, ["pickup_id", "received_at"])
    points = src.pickup_points(raw)
    from pointsift.operators import grid
    assert rows(merger.current_histogram(), ["i", "j", "size"]) == rows(grid.cell_counts(points, 0.02), ["i", "j", "size"])
    want = exact_outliers(points, 0.02, 3)
    assert rows(merger.current_outliers(), ["id", "neighbors"]) == rows(want, ["id", "neighbors"])
    # Merging an already merged batch changes nothing.
    assert merger.merge(first_day, "2025-03-01") is False


def test_sweep_resumes_without_recomputing(spark, scratch_dir):
    _, raw = feed(spark, scratch_dir)
    points = src.pickup_points(raw)
    runs = spark.createDataFrame(
        [(1, "pickups", 0.02, 3, 5, 8, "shift", None),
         (2, "pickups", 0.02, 5, 5, 8, "truncate", 10),
         (3, "pickups", -1.0, 3, 5, 8, "shift", None),
         (4, "pickups", 0.05, 2, 5, 8, "shift", None)],
        "run_id long, target string, radius double, min_neighbors long, k long, partitions long, "
        "rule string, exact_limit long",
    )
    out = os.path.join(scratch_dir, "sweep")
    stored_queries.sweep_pickup_runs(spark, runs.filter("run_id = 1"), points, out)
    result = {r["run_id"]: r for r in stored_queries.sweep_pickup_runs(spark, runs, points, out).collect()}
    assert set(result) == {1, 2, 4}
    n = points.count()
    assert result[1]["n_points"] == n
    assert result[2]["n_outliers"] is None
    assert result[1]["n_outliers"] == exact_outliers(points, 0.02, 3).count()
    assert result[4]["n_outliers"] == exact_outliers(points, 0.05, 2).count()


def brute_counts(pts, radius, alive):
    out = {}
    for pid in alive:
        x, y = pts[pid]
        out[pid] = sum(1 for q in alive if q != pid
                       and (x - pts[q][0]) ** 2 + (y - pts[q][1]) ** 2 < radius * radius)
    return out


def test_peeling_matches_brute_force(spark, scratch_dir):
    rng = random.Random(11)
    pts = {i: (rng.uniform(0, 1), rng.uniform(0, 1)) for i in range(1, 120)}
    df = spark.createDataFrame([(k, x, y) for k, (x, y) in pts.items()], "id long, x double, y double")
    alive, want, rnd = set(pts), {}, 0
    while True:
        rnd += 1
        counts = brute_counts(pts, 0.15, alive)
        gone = {p for p, c in counts.items() if c < 4}
        if not gone:
            break
        for p in gone:
            want[p] = rnd
        alive -= gone
    got = study_queries.peel_outliers(spark, df, 0.15, 4, os.path.join(scratch_dir, "peel"))
    assert {r["id"]: r["round"] for r in got.collect()} == want


def test_radius_budget_matches_scan(spark):
    rng = random.Random(2)
    pts = {i: (rng.gauss(0, 0.01), rng.gauss(0, 0.01)) for i in range(1, 80)}
    pts[100] = (1.0, 1.0)
    df = spark.createDataFrame([(k, x, y) for k, (x, y) in pts.items()], "id long, x double, y double")
    got = study_queries.radius_for_budget(df, 3, share=0.05, steps=20).first()
    budget = int(0.05 * len(pts))
    want = None
    for k in range(21):
        c = brute_counts(pts, study_queries.ladder_radius(k), set(pts))
        if sum(1 for v in c.values() if v < 3) <= budget:
            want = k
            break
    assert got["k"] == want


def test_fit_matches_direct_counts(spark):
    pts = [(1, 0.0, 0.0), (2, 0.01, 0.0), (3, 0.02, 0.0), (4, 1.0, 1.0), (5, 2.0, 2.0)]
    df = spark.createDataFrame(pts, "id long, x double, y double")
    labels = spark.createDataFrame([(1, 0), (4, 1), (5, 0)], "id long, label int")
    runs = spark.createDataFrame(
        [(7, "pickups", 0.05, 1, 5, 8, "shift", None), (8, "pickups", 0.05, 3, 5, 8, "shift", None)],
        "run_id long, target string, radius double, min_neighbors long, k long, partitions long, "
        "rule string, exact_limit long",
    )
    got = {r["run_id"]: r for r in study_queries.fit_runs(df, labels, runs).collect()}
    # Run 7 predicts ids 4 and 5 (no neighbours): TP=1, FP=1, FN=0.
    assert got[7]["precision"] == 0.5 and got[7]["recall"] == 1.0
    # Run 8 predicts every point: TP=1, FP=2.
    assert abs(got[8]["f1"] - 0.5) < 1e-12
    assert got[7]["chosen"] and not got[8]["chosen"]
