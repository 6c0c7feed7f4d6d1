"""Finite coordinates of any size: each search ends with right counts for far and near points alike."""

import math
import random

import pytest

from pointsift.operators import grid
from pointsift.operators.neighbors import neighbor_counts, neighbor_counts_nd
from pointsift.operators.words import words_per_document
from pointsift.plans.outliers import outlier_report


def _plain(points, radius):
    close = lambda p, q: sum((a - b) * (a - b) for a, b in zip(p[1:], q[1:])) < radius * radius
    return {p[0]: sum(p[0] != q[0] and close(p, q) for q in points) for p in points}


@pytest.mark.parametrize("cap", [None, 3])
@pytest.mark.parametrize("radius", [0.02, 1.0, 3.0])
def test_counts_at_every_magnitude(spark, radius, cap):
    rng = random.Random(4)
    edge = 0.35 * radius * 2 ** 40
    centres = [0.0, 1e300, -1e300, 3.4028234663852886e38, 1.7e308, edge, edge / 2, -edge / 2, edge / 4, 2.0 ** 36, 2.0 ** 41, 5e12]
    points = []
    for c in centres:
        for _ in range(12):
            points.append((len(points), c + rng.uniform(-2, 2) * radius, rng.choice([0.0, c]) + rng.uniform(-1, 1) * radius))
    got = {r.id: r.neighbors for r in neighbor_counts(spark.createDataFrame(points, "id long, x double, y double"), radius, cap).collect()}
    assert got == {k: n if cap is None else min(n, cap) for k, n in _plain(points, radius).items()}


def test_one_far_point_leaves_the_report_whole(spark):
    rows = [(f, i, i * 0.001, 2.0) for f in ("a", "b") for i in range(30)] + [("a", 99, 1e300, 2.0)]
    points = spark.createDataFrame(rows, "file_name string, id long, x double, y double")
    report = outlier_report(points, 0.02, 10, 5, keys=("file_name",))
    got = {r.file_name: (r.n_points, r.n_outliers, r.n_sure) for r in report.summary.collect()}
    assert got == {"a": (31, 1, 1), "b": (30, 0, 0)}
    assert [r.id for r in report.top_outliers.collect()] == [99]
    assert grid.cell_counts(points, 0.02).count() > 1


def test_many_dimensions(spark):
    rng = random.Random(9)
    points = [(i, *[rng.random() for _ in range(17)]) for i in range(80)] + [(80, *[1e300] * 17), (81, *[1e300] * 17)]
    rows = spark.createDataFrame([(p[0], list(p[1:])) for p in points], "id long, coords array<double>")
    for cap in (None, 2):
        got = {r.id: r.neighbors for r in neighbor_counts_nd(rows, 1.4, cap).collect()}
        assert got == {k: n if cap is None else min(n, cap) for k, n in _plain(points, 1.4).items()}
    assert math.isfinite(sum(got.values()))


def test_null_text_has_no_words(spark):
    rows = spark.createDataFrame([(1, None), (2, "a b a")], "doc_id long, text string")
    assert sorted(tuple(r) for r in words_per_document(rows).collect()) == [(1, 0, 0), (2, 3, 2)]
