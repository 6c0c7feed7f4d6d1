"""Distances to the k-th nearest point against all pairs."""

import math
import random

import pytest

from pointsift.operators import blocks, isolation
from pointsift.operators.isolation import kth_neighbor_distances

SCHEMA = "id long, x double, y double"


def expected(points, k):
    out = {}
    for i, x, y in points:
        squares = sorted((x - p) * (x - p) + (y - q) * (y - q) for j, p, q in points if j != i)
        out[i] = math.sqrt(squares[k - 1]) if len(squares) >= k else None
    return out


def town(rng):
    """A crowd, a pile on one spot, thin surroundings and a few places far away."""
    points = [(44 + rng.gauss(0, 0.003), -69 + rng.gauss(0, 0.003)) for _ in range(300)] + [(44.01, -69.0)] * 30
    return points + [(44 + rng.uniform(-3, 3), -69 + rng.uniform(-3, 3)) for _ in range(60)] + [(0.0, 0.0)] * 3 + [(-69.0, 44.0)] * 11


def lattice(rng):
    return [(0.25 * rng.randint(-9, 9), 0.25 * rng.randint(-9, 9)) for _ in range(200)]


def remote(rng):
    points = [(s * 10.0**e, rng.choice([0.0, 10.0**e])) for s in (1, -1) for e in (0, 5, 12, 38, 170, 300) for _ in range(4)]
    return points + [(3.4e38 * (1 + k * 1e-9), 1.0) for k in range(90)] + [(rng.random(), rng.random()) for _ in range(90)]


@pytest.mark.parametrize("made, few", [(town, 1024), (town, 30), (lattice, 1024), (remote, 100)])
def test_distances_equal_brute_force(spark, monkeypatch, made, few):
    monkeypatch.setattr(isolation, "FEW_PAIRS", few)
    points = [(i, *map(float, p)) for i, p in enumerate(made(random.Random(few)))]
    rows = kth_neighbor_distances(spark.createDataFrame(points, SCHEMA), 10).collect()
    assert len(rows) == len(points) and {r.id: r.kth_distance for r in rows} == expected(points, 10)


@pytest.mark.parametrize("count", [0, 1, 10, 11])
def test_too_few_others_give_null(spark, count):
    points = [(i, 1.0, 0.5 * (i % 3)) for i in range(count)]
    rows = kth_neighbor_distances(spark.createDataFrame(points, SCHEMA), 10).collect()
    assert {r.id: r.kth_distance for r in rows} == expected(points, 10)


def test_neighbors_across_the_edges_of_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_VALUES", 600)
    monkeypatch.setattr(blocks, "SMALL_BLOCK", 100)
    rng = random.Random(8)
    points = [(i, *map(float, p)) for i, p in enumerate([p for made in (town, town, town, remote) for p in made(rng)])]
    found = kth_neighbor_distances(spark.createDataFrame(points, SCHEMA), 10)
    assert {r.id: r.kth_distance for r in found.collect()} == expected(points, 10)
    # Pairs of cells or of points never become rows; they would grow faster than the points.
    assert "q_weight" not in found._jdf.queryExecution().toString()
