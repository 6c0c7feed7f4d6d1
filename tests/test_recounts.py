"""Counts around some places against brute force. All points are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from pointsift.operators.recounts import counts_outside_crowds, full_counts, located, outside_crowds, sparse_cells

SCHEMA = "id long, x double, y double"


def scattered(seed, radius):
    """Random, crowded, coincident, bordering and very remote points."""
    rng = random.Random(seed)
    places = [(rng.uniform(-9, 9) * radius, rng.uniform(-9, 9) * radius) for _ in range(150)]
    places += [(3 * radius + rng.random() * radius / 9, radius) for _ in range(40)]
    places += [(k * radius, 0.0) for k in range(-4, 5)] + [(-0.0, 0.0)] * 3
    places += [(1e300, 0.0), (1e300, radius / 2), (-1e300, 0.0), (2.0**60, 1.0), (2.0**60, 1.0)]
    return [(i, x, y) for i, (x, y) in enumerate(places)]


def brute(points, radius):
    def near(p, q):
        dx, dy = p[1] - q[1], p[2] - q[2]
        return dx * dx + dy * dy < radius * radius

    return {p[0]: sum(near(p, q) for q in points) - 1 for p in points}


@pytest.mark.parametrize("radius", [0.02, 0.5, 1.0, 3.7])
def test_counts_equal_brute_force(spark, radius):
    rows = scattered(4, radius)
    wanted = brute(rows, radius)
    points = spark.createDataFrame(rows, SCHEMA)
    probes = points.filter("id % 3 = 0")
    for most in (1, 10**6):
        counts = {r.id: r.neighbors for r in full_counts(probes, points, radius, most).collect()}
        assert counts == {i: n for i, n in wanted.items() if i % 3 == 0}
    sparse = {r.id: r.neighbors for r in counts_outside_crowds(probes, points, radius, 10).collect()}
    assert sparse == {i: wanted[i] for i in sparse}
    left_out = {i for i in wanted if i % 3 == 0} - set(sparse)
    assert left_out and all(wanted[i] >= 10 for i in left_out)


def test_no_probes_and_no_points(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert full_counts(none, none, 1.0).count() == 0 and counts_outside_crowds(none, none, 1.0, 3).count() == 0


def test_only_points_close_to_sparse_ones_are_looked_at(spark):
    crowds = [(i, 0.001 * (i % 50), 10.0 * (i // 50)) for i in range(200)]
    points = spark.createDataFrame([*crowds, (200, 1.0, 10.0), (201, 500.0, 10.0)], SCHEMA)
    assert {(r.id, r.open) for r in outside_crowds(points, 1.0, 10).collect()} == {(i, False) for i in range(50, 100)} | {(200, True), (201, True)}


def test_cells_beside_a_crowd_are_not_sparse(spark):
    beside = [(i, 0.1, 0.1) for i in range(11)] + [(11, 0.6, 0.1), (12, 1.1, 0.1)]
    sizes = located(spark.createDataFrame(beside, SCHEMA), 1.2).groupBy("a", "b").agg(F.count("*").alias("size"))
    assert {tuple(r) for r in sparse_cells(sizes, 1.2, 10).collect()} == {(2.0, 0.0)}


@pytest.mark.parametrize("radius", [0.02, 0.5, 1.0, 3.7])
def test_no_outlier_is_outside_sparse_cells(spark, radius):
    rows = scattered(7, radius)
    wanted = brute(rows, radius)
    points = located(spark.createDataFrame(rows, SCHEMA), radius)
    sizes = points.groupBy("a", "b").agg(F.count("*").alias("size"))
    found = {r.id for r in points.join(sparse_cells(sizes, radius, 5), ["a", "b"], "left_semi").collect()}
    assert {i for i, n in wanted.items() if n < 5} <= found < set(wanted)
