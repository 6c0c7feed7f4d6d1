"""Counts between blocks of points against a comparison of all points."""

import numpy as np
import pytest

from pointsift.operators import blocks
from pointsift.operators.neighbors import neighbor_counts, neighbor_counts_nd


def all_counts(points, radius):
    found = [sum((points[i, k] - points[:, k]) ** 2 for k in range(points.shape[1])) < radius * radius for i in range(len(points))]
    return [int(f.sum()) - 1 for f in found]


@pytest.mark.parametrize("cap", [None, 4])
def test_crowded_readings_are_counted_between_many_blocks(spark, monkeypatch, cap):
    monkeypatch.setattr(blocks, "BLOCK_VALUES", 600)
    monkeypatch.setattr(blocks, "SMALL_BLOCK", 100)
    rng = np.random.default_rng(5)
    # On a lattice many distances equal the radius exactly; most first coordinates are the same.
    points = np.concatenate([rng.integers(0, 9, (1500, 4)) / 8, rng.normal(0, 3, (300, 4)), [[1e200, 0, 0, 0], [1e200, 0, 0, 0.1], [-3e38, 1, 1, 1]]])
    points[:900, 0] = 0.5
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(points.tolist())], "id long, coords array<double>")
    want = all_counts(points, 0.25)
    got = {r.id: r.neighbors for r in neighbor_counts_nd(rows, 0.25, cap).collect()}
    assert got == {i: n if cap is None else min(n, cap) for i, n in enumerate(want)}


def test_equal_coordinates_do_not_keep_points_together():
    sample = np.column_stack([np.repeat([0.0, 100.0], [60, 40]), np.arange(100) / 50])
    axes, borders = blocks.splits(sample, 3)
    assert set(axes[2:].tolist()) == {1} and borders[1] == 100.0


def test_full_counts_in_the_plane_keep_sets_apart(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_VALUES", 600)
    monkeypatch.setattr(blocks, "SMALL_BLOCK", 100)
    rng = np.random.default_rng(6)
    points = np.concatenate([rng.normal(0, 0.2, (2000, 2)), rng.uniform(-5, 5, (200, 2)), np.zeros((50, 2))])
    days = rng.integers(0, 2, len(points))
    rows = [(i, int(d), f"n{i}", float(x), float(y)) for i, (d, (x, y)) in enumerate(zip(days, points))]
    table = spark.createDataFrame([*rows, (9999, 0, None, None, 1.0)], "id long, day int, name string, x double, y double")
    want = {}
    for day in (0, 1):
        own = np.flatnonzero(days == day)
        want |= {(int(i), day, f"n{i}"): n for i, n in zip(own, all_counts(points[own], 0.3))}
    found = neighbor_counts(table, 0.3, keys=("day",), carry=("name",))
    assert found.columns == ["day", "id", "x", "y", "name", "neighbors"]
    assert {(r.id, r.day, r.name): r.neighbors for r in found.collect()} == want
    assert "_ta" not in found._jdf.queryExecution().executedPlan().toString()
