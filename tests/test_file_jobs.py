"""What the jobs over point files store beside their summary."""

from pointsift.plans.file_queries import exact_outlier_file_job


def test_exact_job_stores_lists_and_times(spark, scratch_dir):
    # Made up: eleven points at one spot, two lone ones and a pair; one file has a deliberately malformed line.
    lines = ["1,1"] * 11 + ["5,5", "7,7", "7,7.001", "1e300,2"]
    rows = [(i, "a.csv", i + 1, line) for i, line in enumerate(lines)] + [(50, "bad.csv", 1, "x,y")]
    spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string").write.parquet(f"{scratch_dir}/point_lines.parquet")
    folder = f"{scratch_dir}/job"
    summary = sorted(map(tuple, exact_outlier_file_job(spark, scratch_dir, folder).collect()))
    assert summary == [("a.csv", True, None, 15, 4, 0), ("bad.csv", False, 1, None, None, None)]
    top = spark.read.parquet(f"{folder}/top_outliers").orderBy("rank")
    assert [(r.file_name, r.rank, r.line_no, r.neighbors) for r in top.collect()] == [
        ("a.csv", 1, 12, 0), ("a.csv", 2, 15, 0), ("a.csv", 3, 13, 1), ("a.csv", 4, 14, 1)
    ]
    times = {r.file_name: r.elapsed_ms for r in spark.read.parquet(f"{folder}/elapsed").collect()}
    assert set(times) == {"a.csv", "bad.csv"} and min(times.values()) > 0
