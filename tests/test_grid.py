"""Grid approximation on the 15-point sample and on edge cases."""

import math

from pyspark.sql import functions as F

from pointsift.operators import grid
from pointsift.plans import outliers

from tests.test_neighbors import SAMPLE


def frame(spark, pts):
    return spark.createDataFrame(
        [(i + 1, float(x), float(y)) for i, (x, y) in enumerate(pts)], "id long, x double, y double"
    )


def summary(df, radius, m, rule="shift"):
    row = outliers.grid_summary(df, radius, m, rule).first()
    return row["n_sure"], row["n_uncertain"]


def test_sample_summaries(spark):
    df = frame(spark, SAMPLE)
    assert grid.cell_counts(df, 1.0).count() == 11
    assert summary(df, 1.0, 3) == (7, 4)
    assert summary(df, 1.0, 2) == (0, 8)
    assert summary(df, 1.0, 1) == (0, 2)
    assert summary(df, 2.0, 4) == (1, 8)
    assert summary(df, 0.5, 2) == (8, 3)


def test_sample_cells_and_status(spark):
    df = frame(spark, SAMPLE)
    hoods = {(r["i"], r["j"]): r for r in grid.cell_neighborhoods(grid.cell_counts(df, 1.0)).collect()}
    assert hoods[(4, 3)]["size"] == 4 and hoods[(4, 3)]["n3"] == 4 and hoods[(4, 3)]["n7"] == 7
    assert hoods[(1, 2)]["n3"] == 3 and hoods[(1, 2)]["n7"] == 7
    smallest = [(r["i"], r["j"]) for r in grid.smallest_cells(grid.cell_counts(df, 1.0), 5).orderBy("rank").collect()]
    assert smallest == [(1, 2), (1, 11), (2, 2), (2, 3), (4, 9)]


def test_cell_rules_on_negative_edges(spark):
    side = 1.0
    radius = side * 2 * math.sqrt(2)
    xs = [-2.0, -1.5, -1.0, -0.5, 0.0, 1.0]
    df = spark.createDataFrame([(i, x, 0.0) for i, x in enumerate(xs)], "id long, x double, y double")
    shift = [r["i"] for r in grid.assign_cells(df, radius, "shift").orderBy("id").collect()]
    trunc = [r["i"] for r in grid.assign_cells(df, radius, "truncate").orderBy("id").collect()]
    assert shift == [-3, -2, -2, -1, 0, 1]
    assert trunc == [-2, -1, -1, 0, 0, 1]


def test_truncate_loses_guarantee(spark):
    df = frame(spark, [(-0.7, -0.7), (0.3, 0.3)])
    assert summary(df, 1.0, 1, "shift") == (0, 2)
    assert summary(df, 1.0, 1, "truncate") == (0, 0)


def test_duplicates_and_threshold(spark):
    df = frame(spark, [(1, 1), (1, 1), (1, 1), (9, 9)])
    assert summary(df, 1.0, 2) == (1, 0)
    assert summary(df, 1.0, 3) == (4, 0)
    n = outliers.exact_outlier_count(df, 1.0, 2).first()["n_outliers"]
    assert n == 1
    assert outliers.exact_outlier_count(df, 1.0, 3).first()["n_outliers"] == 4


def test_empty_input_gives_zeros(spark):
    df = spark.createDataFrame([], "id long, x double, y double")
    assert summary(df, 1.0, 3) == (0, 0)
    assert outliers.exact_outlier_count(df, 1.0, 3).first()["n_outliers"] == 0


def test_guarantee_on_sample(spark):
    df = frame(spark, SAMPLE)
    for radius, m in [(1.0, 3), (1.0, 2), (2.0, 4), (0.5, 2)]:
        status = {r["id"]: r["status"] for r in outliers.point_status(df, radius, m).collect()}
        exact = {r["id"] for r in outliers.exact_outliers(df, radius, m).collect()}
        sure = {k for k, v in status.items() if v == "sure"}
        unsure = {k for k, v in status.items() if v == "uncertain"}
        assert sure <= exact <= sure | unsure


def test_report_gate(spark):
    df = frame(spark, SAMPLE)
    at_limit = outliers.outlier_report(df, 1.0, 3, 5, exact_limit=15).summary.first()
    assert at_limit["n_points"] == 15 and at_limit["n_outliers"] is None
    above = outliers.outlier_report(df, 1.0, 3, 5, exact_limit=16).summary.first()
    assert above["n_outliers"] == 9
    assert (above["n_sure"], above["n_uncertain"]) == (7, 4)
    top = [r["id"] for r in outliers.outlier_report(df, 1.0, 3, 5).top_outliers.orderBy("rank").collect()]
    assert top == [2, 13, 5, 6, 11]


def test_min_neighbors_sweep_laws(spark):
    df = frame(spark, SAMPLE)
    rows = outliers.min_neighbors_sweep(df, 1.0, range(1, 8)).orderBy("m").collect()
    for prev, cur in zip(rows, rows[1:]):
        assert cur["n_outliers"] >= prev["n_outliers"] and cur["n_sure"] >= prev["n_sure"]
    for r in rows:
        assert r["n_sure"] <= r["n_outliers"] <= r["n_sure"] + r["n_uncertain"]
    assert rows[2]["n_outliers"] == 9


def test_ranked_per_group(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("a", 2), ("b", 5)], "g string, v int")
    got = grid.ranked(df, [F.col("v")], 2, keys=("g",)).orderBy("g", "rank").collect()
    assert [(r["g"], r["v"], r["rank"]) for r in got] == [("a", 1, 1), ("a", 2, 2), ("b", 5, 1)]
