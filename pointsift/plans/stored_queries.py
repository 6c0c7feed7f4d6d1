"""Named queries that write tables: loads, quarantines, merges and sweeps.

The write-side jobs take an output folder. The named queries (taking a session
and the folder of input tables) give each run a fresh folder under the
session's checkpoint root, run the job, and return what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsift.functions.cells import cell_index
from pointsift.operators import grid
from pointsift.operators import neighbors as nb
from pointsift.plans.merging import MergeSettings, merge_daily
from pointsift.plans.storage import read_or_none, write_table
from pointsift.session import run_folder, table_path
from pointsift.sources import features as fs
from pointsift.sources import pickups as src
from pointsift.sources import point_files as pf
from pointsift.sources import runs as rs

RADIUS = 0.02
MIN_NEIGHBORS = 10


# -- loads and quarantines ---------------------------------------------------

def load_clean_pickups(spark: SparkSession, pickups_path: str, out_dir: str) -> DataFrame:
    """Write the clean pickup table and the quarantine of dropped pickups.

    Both tables are overwritten as a whole, so a rerun on the same input
    writes the same tables.
    """
    raw = src.read_pickups(spark, pickups_path)
    write_table(src.clean_pickups(raw), f"{out_dir}/clean")
    write_table(src.rejected_pickups(raw), f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/clean")


def clean_pickups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current, valid pickups with normalised base, as written to the clean table."""
    return load_clean_pickups(spark, table_path(base_dir, "pickups"), run_folder(spark, "clean_pickups"))


def load_point_lines(spark: SparkSession, lines_path: str, out_dir: str) -> DataFrame:
    """Write the valid points and the quarantine of malformed lines."""
    lines = pf.read_point_lines(spark, lines_path)
    write_table(pf.valid_points(lines), f"{out_dir}/points")
    write_table(pf.malformed_lines(lines), f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/points")


def parse_point_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """``line_id, file_name, line_no, x, y`` as written to the points table."""
    return load_point_lines(spark, table_path(base_dir, "point_lines"), run_folder(spark, "point_lines"))


def quarantine_point_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """``line_id, file_name, line_no, line, reason`` as written to the quarantine."""
    out_dir = run_folder(spark, "point_lines")
    load_point_lines(spark, table_path(base_dir, "point_lines"), out_dir)
    return spark.read.parquet(f"{out_dir}/quarantine")


def validate_outlier_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """``run_id, valid, reason`` for every submitted run."""
    return rs.validate_runs(rs.read_runs(spark, table_path(base_dir, "outlier_runs")))


# -- partitioned daily histogram ---------------------------------------------

def daily_cell_counts(points: DataFrame, radius: float) -> DataFrame:
    """``day, i, j, size`` for points carrying a ``ts`` column."""
    return points.select(
        F.to_date("ts").alias("day"),
        cell_index("x", radius).alias("i"),
        cell_index("y", radius).alias("j"),
    ).groupBy("day", "i", "j").agg(F.count(F.lit(1)).alias("size"))


def write_daily_cells(points: DataFrame, radius: float, out_dir: str) -> None:
    """Write the daily histogram partitioned by day.

    Only the days present in ``points`` are replaced, so rewriting one day
    leaves the other partitions untouched.
    """
    write_table(daily_cell_counts(points, radius), out_dir, partition_by=["day"],
                replace_partitions=True)


def write_daily_cell_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``day, i, j, size`` as stored in the day-partitioned table."""
    out_dir = run_folder(spark, "daily_cell_counts")
    points = src.pickup_points(src.read_pickups(spark, table_path(base_dir, "pickups")), ("ts",))
    write_daily_cells(points, RADIUS, out_dir)
    return spark.read.parquet(out_dir).select("day", "i", "j", "size")


# -- merges --------------------------------------------------------------------

def merge_pickup_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state keyed by ``pickup_id`` after merging every day's deliveries."""
    raw = src.read_pickups(spark, table_path(base_dir, "pickups"))
    merger = merge_daily(spark, raw, run_folder(spark, "pickup_state"), MergeSettings())
    return merger.current_state()


def merge_cell_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored cell histogram ``i, j, size`` after merging every day's deliveries."""
    raw = src.read_pickups(spark, table_path(base_dir, "pickups"))
    merger = merge_daily(
        spark, raw, run_folder(spark, "cell_histogram"),
        MergeSettings(radius=RADIUS, keep_histogram=True),
    )
    return merger.current_histogram()


def merge_exact_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored exact outliers ``id, neighbors`` after merging every day's deliveries."""
    raw = src.read_pickups(spark, table_path(base_dir, "pickups"))
    merger = merge_daily(
        spark, raw, run_folder(spark, "exact_outliers"),
        MergeSettings(radius=RADIUS, min_neighbors=MIN_NEIGHBORS, keep_outliers=True),
    )
    return merger.current_outliers()


def log_outlier_changes(spark: SparkSession, pickups_path: str, root: str, radius: float = RADIUS,
                        min_neighbors: int = MIN_NEIGHBORS) -> DataFrame:
    """``received_on, id, change, neighbors``: what each day's arrivals turned into an outlier or back.

    Everything is stored under ``root``. A call with the same folder goes on
    with the first day that is not merged yet and adds nothing for the others.
    """
    settings = MergeSettings(radius=radius, min_neighbors=min_neighbors, keep_outliers=True, log_changes=True)
    merger = merge_daily(spark, src.read_pickups(spark, pickups_path), root, settings)
    return merger.outlier_changes().select(F.col("batch").cast("date").alias("received_on"), "id", "change", "neighbors")


def outlier_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pickups each day's arrivals made outliers, and which they cleared."""
    return log_outlier_changes(spark, table_path(base_dir, "pickups"), run_folder(spark, "outlier_changes"))


# -- parameter sweeps ------------------------------------------------------------

SWEEP_SCHEMA = "run_id long, n_points long, n_outliers long, n_sure long, n_uncertain long"
FEATURE_SWEEP_SCHEMA = "run_id long, n_points long, n_outliers long"


def _store_run(spark: SparkSession, out_dir: str, row: tuple, schema: str) -> None:
    """Store one run's row as its own folder; the folder appears only when complete."""
    df = spark.createDataFrame([row], schema)
    df.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/results/run={row[0]}")


def _done_runs(spark: SparkSession, out_dir: str) -> set[str]:
    stored = read_or_none(spark, f"{out_dir}/results")
    if stored is None:
        return set()
    return {str(r[0]) for r in stored.select("run").distinct().collect()}


def _stored_runs(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    stored = read_or_none(spark, f"{out_dir}/results")
    if stored is None:
        return spark.createDataFrame([], schema)
    cols = [c.split()[0] for c in schema.split(",")]
    return stored.select(*cols)


def sweep_pickup_runs(spark: SparkSession, runs: DataFrame, points: DataFrame,
                      out_dir: str) -> DataFrame:
    """Run the outlier report for every valid run that targets the pickups.

    Invalid runs are skipped; their reasons are stored beside the results.
    Each run's row is stored (and committed) as soon as it is computed; after
    a stop, only the runs without a stored row are computed. Runs sharing a
    radius share one exact search whose cap is their largest threshold, and
    runs sharing a radius and rule share one cell-neighbourhood table.
    """
    checked = rs.validate_runs(runs)
    write_table(checked.filter(~F.col("valid")), f"{out_dir}/skipped")
    todo = (
        rs.valid_runs(runs).filter(F.col("target") == rs.PICKUP_TARGET)
        .select("run_id", "radius", "min_neighbors", "rule", "exact_limit")
        .collect()
    )
    done = _done_runs(spark, out_dir)
    todo = [r for r in todo if str(r["run_id"]) not in done]
    if todo:
        n_points = points.count()
    by_radius: dict[float, list] = {}
    for r in todo:
        by_radius.setdefault(float(r["radius"]), []).append(r)
    for radius, group in sorted(by_radius.items()):
        searched = [
            r for r in group if r["exact_limit"] is None or n_points < r["exact_limit"]
        ]
        spread = {}
        if searched:
            cap = max(int(r["min_neighbors"]) for r in searched)
            counts = nb.neighbor_counts(points, radius, cap=cap).select("neighbors")
            ms = sorted({int(r["min_neighbors"]) for r in searched})
            row = counts.agg(*[
                F.sum(F.when(F.col("neighbors") < m, 1).otherwise(0)).alias(f"m{m}") for m in ms
            ]).first()
            spread = {m: int(row[f"m{m}"] or 0) for m in ms}
        for rule in sorted({r["rule"] for r in group}):
            hoods = grid.cell_neighborhoods(grid.cell_counts(points, radius, rule)).cache()
            for r in [g for g in group if g["rule"] == rule]:
                m = int(r["min_neighbors"])
                approx = grid.approx_outlier_summary(hoods, m).first()
                n_out = spread.get(m) if r in searched else None
                _store_run(
                    spark, out_dir,
                    (int(r["run_id"]), n_points, n_out, int(approx["n_sure"]), int(approx["n_uncertain"])),
                    SWEEP_SCHEMA,
                )
            hoods.unpersist()
    return _stored_runs(spark, out_dir, SWEEP_SCHEMA)


def outlier_param_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """``run_id, n_points, n_outliers, n_sure, n_uncertain`` per valid pickup run."""
    runs = rs.read_runs(spark, table_path(base_dir, "outlier_runs"))
    points = src.pickup_points(src.read_pickups(spark, table_path(base_dir, "pickups")))
    return sweep_pickup_runs(spark, runs, points, run_folder(spark, "outlier_param_sweep"))


def sweep_feature_runs(spark: SparkSession, runs: DataFrame, readings: DataFrame,
                       out_dir: str) -> DataFrame:
    """Exact outlier counts for every valid run that targets a sensor dataset.

    Runs sharing a dataset and radius share one search capped at their
    largest threshold. Each run's row is stored as it finishes; a restart
    computes only the runs not yet stored.
    """
    todo = (
        rs.valid_runs(runs).filter(F.col("target").isin(*fs.DATASET_DIMENSIONS))
        .select("run_id", "target", "radius", "min_neighbors", "exact_limit")
        .collect()
    )
    done = _done_runs(spark, out_dir)
    todo = [r for r in todo if str(r["run_id"]) not in done]
    valid = fs.valid_readings(readings)
    sizes = {}
    if todo:
        sizes = {r["dataset"]: int(r["n"]) for r in valid.groupBy("dataset").agg(
            F.count(F.lit(1)).alias("n")).collect()}
    groups: dict[tuple, list] = {}
    for r in todo:
        groups.setdefault((r["target"], float(r["radius"])), []).append(r)
    for (dataset, radius), group in sorted(groups.items()):
        n_points = sizes.get(dataset, 0)
        searched = [r for r in group if r["exact_limit"] is None or n_points < r["exact_limit"]]
        spread = {}
        if searched:
            cap = max(int(r["min_neighbors"]) for r in searched)
            counts = nb.neighbor_counts_nd(
                valid.filter(F.col("dataset") == dataset), radius, cap=cap, id_col="point_id"
            )
            ms = sorted({int(r["min_neighbors"]) for r in searched})
            row = counts.agg(*[
                F.sum(F.when(F.col("neighbors") < m, 1).otherwise(0)).alias(f"m{m}") for m in ms
            ]).first()
            spread = {m: int(row[f"m{m}"] or 0) for m in ms}
        for r in group:
            n_out = spread.get(int(r["min_neighbors"])) if r in searched else None
            _store_run(spark, out_dir, (int(r["run_id"]), n_points, n_out), FEATURE_SWEEP_SCHEMA)
    return _stored_runs(spark, out_dir, FEATURE_SWEEP_SCHEMA)


def feature_param_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """``run_id, n_points, n_outliers`` per valid run on a sensor dataset."""
    runs = rs.read_runs(spark, table_path(base_dir, "outlier_runs"))
    readings = fs.read_features(spark, table_path(base_dir, "feature_points"))
    return sweep_feature_runs(spark, runs, readings, run_folder(spark, "feature_param_sweep"))
