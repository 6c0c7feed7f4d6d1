"""Exact neighbour counting against brute force on small hand-built inputs."""

import itertools
import math
import random

import numpy as np
import pytest

from pointsift.operators.neighbors import (
    grid_offsets,
    neighbor_counts,
    neighbor_counts_nd,
    points_near,
)

SAMPLE = [
    (0.4, 0.9), (0.5, 4.1), (0.8, 0.91), (0.81, 1.1), (1.1, 5.0), (1.11, 5.1),
    (1.5, 1.1), (1.52, 1.11), (1.53, 1.12), (1.54, 1.13), (1.51, 3.2), (1.52, 3.6),
    (3.21, 4.6), (4.11, 4.11), (4.32, 4.3),
]
SAMPLE_NEIGHBORS = [2, 0, 6, 6, 1, 1, 5, 5, 5, 5, 1, 1, 0, 1, 1]


def brute(points, radius):
    out = {}
    for pid, x, y in points:
        out[pid] = sum(
            1 for qid, u, v in points
            if qid != pid and (x - u) * (x - u) + (y - v) * (y - v) < radius * radius
        )
    return out


def frame(spark, points):
    return spark.createDataFrame(points, "id long, x double, y double")


def as_dict(df):
    return {r["id"]: r["neighbors"] for r in df.collect()}


def test_sample_counts(spark):
    pts = [(i + 1, x, y) for i, (x, y) in enumerate(SAMPLE)]
    got = as_dict(neighbor_counts(frame(spark, pts), 1.0))
    assert [got[i + 1] for i in range(15)] == SAMPLE_NEIGHBORS


def test_sample_capped(spark):
    pts = [(i + 1, x, y) for i, (x, y) in enumerate(SAMPLE)]
    got = as_dict(neighbor_counts(frame(spark, pts), 1.0, cap=3))
    assert [got[i + 1] for i in range(15)] == [min(n, 3) for n in SAMPLE_NEIGHBORS]


def test_strict_radius(spark):
    # (0, 0) and (3, 4) are exactly 5 apart: not neighbours.
    got = as_dict(neighbor_counts(frame(spark, [(1, 0.0, 0.0), (2, 3.0, 4.0)]), 5.0))
    assert got == {1: 0, 2: 0}


def test_coincident_points_are_neighbours(spark):
    pts = [(1, 1.0, 1.0), (2, 1.0, 1.0), (3, 1.0, 1.0), (4, 9.0, 9.0)]
    assert as_dict(neighbor_counts(frame(spark, pts), 1.0)) == {1: 2, 2: 2, 3: 2, 4: 0}
    assert as_dict(neighbor_counts(frame(spark, pts), 1.0, cap=1)) == {1: 1, 2: 1, 3: 1, 4: 0}


def test_random_lattice_matches_brute_force(spark):
    rng = random.Random(7)
    pts = []
    pid = 0
    # Clustered, lattice-aligned and duplicated points, with negative coordinates.
    for _ in range(250):
        pid += 1
        pts.append((pid, rng.uniform(-1, 1), rng.uniform(-1, 1)))
    for a, b in itertools.product(range(-4, 5), repeat=2):
        pid += 1
        pts.append((pid, a * 0.1, b * 0.1))
    for _ in range(30):
        pid += 1
        pts.append((pid, 0.3, -0.3))
    df = frame(spark, pts)
    for radius in (0.1, 0.25):
        want = brute(pts, radius)
        assert as_dict(neighbor_counts(df, radius)) == want
        assert as_dict(neighbor_counts(df, radius, cap=4)) == {k: min(v, 4) for k, v in want.items()}


def test_keys_separate_point_sets(spark):
    pts = [("a", 1, 0.0, 0.0), ("a", 2, 0.1, 0.0), ("b", 3, 0.05, 0.0)]
    df = spark.createDataFrame(pts, "g string, id long, x double, y double")
    got = {r["id"]: r["neighbors"] for r in neighbor_counts(df, 0.2, keys=("g",)).collect()}
    assert got == {1: 1, 2: 1, 3: 0}


def test_probes_subset(spark):
    pts = [(i + 1, x, y) for i, (x, y) in enumerate(SAMPLE)]
    df = frame(spark, pts)
    probes = df.filter("id in (1, 7, 13)")
    got = as_dict(neighbor_counts(df, 1.0, probes=probes))
    assert got == {1: 2, 7: 5, 13: 0}


def test_points_near(spark):
    pts = [(1, 0.0, 0.0), (2, 0.5, 0.0), (3, 2.0, 0.0)]
    df = frame(spark, pts)
    near = {r["id"] for r in points_near(df.filter("id = 1"), df, 1.0).collect()}
    assert near == {1, 2}


def test_grid_offsets_geometry():
    for ratio in (0.35, 0.1):
        full, ring = grid_offsets(ratio)
        assert (0, 0) in full
        for da, db in full:
            assert ratio * math.hypot(abs(da) + 1, abs(db) + 1) < 1
        reach = max(max(abs(a), abs(b)) for a, b in full + ring)
        # Any cell beyond the reach is at least one radius away.
        assert ratio * (reach) >= 1


def test_nd_matches_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for pid in range(120):
        dim = 3 if pid % 2 else 5
        rows.append(("d3" if dim == 3 else "d5", pid, [rng.uniform(-1, 1) for _ in range(dim)]))
    rows.append(("d3", 1000, rows[1][2][:]))
    df = spark.createDataFrame(rows, "dataset string, point_id long, coords array<double>")
    radius = 0.7

    def dist2(a, b):
        return sum((u - v) * (u - v) for u, v in zip(a, b))

    want = {}
    for ds, pid, c in rows:
        want[pid] = sum(1 for ds2, q, d in rows if ds2 == ds and q != pid and dist2(c, d) < radius * radius)
    got = {r["point_id"]: r["neighbors"] for r in
           neighbor_counts_nd(df, radius, keys=("dataset",), id_col="point_id").collect()}
    assert got == want
    capped = {r["point_id"]: r["neighbors"] for r in
              neighbor_counts_nd(df, radius, cap=3, keys=("dataset",), id_col="point_id").collect()}
    assert capped == {k: min(v, 3) for k, v in want.items()}


def test_rejects_bad_radius(spark):
    df = frame(spark, [(1, 0.0, 0.0)])
    for bad in (0.0, -1.0, float("nan"), float("inf")):
        with pytest.raises(ValueError):
            neighbor_counts(df, bad)


def test_no_nested_loop_join(spark):
    pts = [(i + 1, x, y) for i, (x, y) in enumerate(SAMPLE)]
    plan = neighbor_counts(frame(spark, pts), 1.0, cap=3)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan


def test_dense_cells_are_split(spark):
    rng = random.Random(11)
    points = [(i, rng.gauss(-3.0, 0.4), rng.gauss(2.0, 0.4)) for i in range(3000)]
    points += [(5000 + i, -3.0, 2.0) for i in range(400)]
    found = neighbor_counts(frame(spark, points), 2.0)
    x, y = np.array([p[1] for p in points]), np.array([p[2] for p in points])
    near = (x[:, None] - x) ** 2 + (y[:, None] - y) ** 2 < 4.0
    assert {r.id: r.neighbors for r in found.collect()} == dict(zip([p[0] for p in points], (near.sum(axis=1) - 1).tolist()))
