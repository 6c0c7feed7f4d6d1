"""Dense zones against plain breadth-first search over all pairs."""

import random

import pytest

from pointsift.operators import zones
from pointsift.operators.zones import dense_zones


def expected(points, radius, least):
    square = radius * radius
    distance = lambda p, q: (p[1] - q[1]) * (p[1] - q[1]) + (p[2] - q[2]) * (p[2] - q[2])
    near = {p[0]: [q for q in points if q[0] != p[0] and distance(p, q) < square] for p in points}
    core = {p[0]: len(near[p[0]]) >= least for p in points}
    zone = {}
    for start in sorted(i for i in core if core[i]):
        waiting = [] if start in zone else [start]
        while waiting:
            i = waiting.pop()
            if i not in zone:
                zone[i] = start
                waiting += [q[0] for q in near[i] if core[q[0]]]
    for p in points:
        if not core[p[0]]:
            linked = [(distance(p, q), q[0]) for q in near[p[0]] if core[q[0]]]
            zone[p[0]] = zone[min(linked)[1]] if linked else None
    return {(i, core[i], zone[i]) for i in core}


def chain(rng):
    """Clumps in a row, each in reach of the next one only, besides scattered points."""
    points = [(0.013 * k + rng.choice([0, 1e-4]), -0.009 * (k % 2)) for k in range(70) for _ in range(3)]
    return points + [(rng.uniform(-1, 2), rng.uniform(-1, 1)) for _ in range(80)]


def crowds(rng):
    """Two crowded squares with a gap close to the radius, so that only few of their pairs are in reach."""
    gap = rng.choice([0.0199, 0.02, 0.0201])
    side = lambda: (round(rng.random() * 0.006, 5), round(rng.random() * 0.006, 5))
    points = [(x - 0.006, y) for x, y in (side() for _ in range(150))] + [(x + gap, y) for x, y in (side() for _ in range(150))]
    return points + [(0.0, 0.003), (gap, 0.003)] * 2 + [(gap / 2, 0.003)]


def lattice(rng):
    """Points in steps of the radius: equal distances and coordinates on both sides of zero."""
    return [(0.02 * rng.randint(-4, 4), 0.01 * rng.randint(-6, 6)) for _ in range(250)]


def remote(rng):
    far = [(s * 10.0**e, 1.0) for s in (1, -1) for e in (12, 40, 300) for _ in range(6)]
    return far + [(1e300, -1e300)] * 3 + [(0.001 * k, 0.0) for k in range(8)] + [(2.0**60 + 256 * k, 5.0) for k in range(9)]


@pytest.mark.parametrize("made", [chain, crowds, lattice, remote])
@pytest.mark.parametrize("seed", [1, 2])
def test_zones_equal_brute_force(spark, monkeypatch, made, seed):
    monkeypatch.setattr(zones, "FEW_PAIRS", [4096, 20][seed - 1])
    rng = random.Random(seed)
    points = [(i, float(x), float(y)) for i, (x, y) in zip(rng.sample(range(10_000), 400), made(rng))]
    got = dense_zones(spark.createDataFrame(points, "id long, x double, y double"), 0.02, 5)
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(points) and set(rows) == expected(points, 0.02, 5)


def test_no_points_have_no_zones(spark):
    assert dense_zones(spark.createDataFrame([], "id long, x double, y double"), 0.02, 5).count() == 0
