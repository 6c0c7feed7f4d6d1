"""Sensor readings whose arrays have other lengths than their dataset prescribes."""

from pointsift.plans.feature_queries import grid_rule_disagreement


def test_short_readings_do_not_stop_the_comparison_of_cell_rules(spark, scratch_dir):
    rows = [(1, "vibe_a", [-0.3, 0.05]), (2, "vibe_a", [0.5]), (3, "vibe_a", []), (4, "vibe_a", None), (5, "vibe_a", [1.0, 2.0, 3.0])]
    rows += [(10 + i, "vibe_a", [0.05, 0.05]) for i in range(6)]
    readings = spark.createDataFrame(rows, "point_id long, dataset string, coords array<double>")
    readings.selectExpr("*", "timestamp_ntz'2025-03-01 00:00:00' recorded_at").write.parquet(f"{scratch_dir}/feature_points.parquet")
    assert [tuple(r) for r in grid_rule_disagreement(spark, scratch_dir).collect()] == [(1, "uncertain", "inlier")]
