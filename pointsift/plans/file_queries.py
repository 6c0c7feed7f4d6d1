"""Named queries over uploaded point files (the ``point_lines`` table).

Every file is its own point set: neighbours, cells and rankings never mix
files. All files are processed by one distributed job keyed on
``file_name`` -- there is no loop over files. Each function takes a session
and the folder holding ``point_lines.parquet``.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsift.functions.cells import whole_cell
from pointsift.operators import grid
from pointsift.operators.neighbors import neighbor_counts
from pointsift.plans import outliers
from pointsift.session import checkpoint_root, run_folder, saved, table_path
from pointsift.sources import point_files as pf

RADIUS = 0.02
MIN_NEIGHBORS = 10
TOP_K = 5
EXACT_LIMIT = 200_000

# Defaults of the approximation-only job.
APPROX_RADIUS = 1.0
APPROX_MIN_NEIGHBORS = 3
APPROX_TOP_K = 10

FILE = ("file_name",)


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.read_point_lines(spark, table_path(base_dir, "point_lines"))


def _usable(spark: SparkSession, base_dir: str) -> DataFrame:
    return pf.usable_file_points(_lines(spark, base_dir)).withColumnRenamed("line_id", "id")


def parse_point_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """``line_id, file_name, line_no, x, y`` for every valid line."""
    return pf.valid_points(_lines(spark, base_dir))


def quarantine_point_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """``line_id, file_name, line_no, line, reason`` for every malformed line."""
    return pf.malformed_lines(_lines(spark, base_dir))


def validate_point_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file line counts and the first malformed line."""
    return pf.file_validation(_lines(spark, base_dir))


def point_file_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """``file_name, line_no, x, y, neighbors`` for the outliers of every usable file."""
    found = outliers.exact_outliers(
        _usable(spark, base_dir), RADIUS, MIN_NEIGHBORS, keys=FILE, carry=("line_no",)
    )
    return found.select("file_name", "line_no", "x", "y", "neighbors")


def top_outliers_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """``file_name, rank, line_no, x, y, neighbors``: ``K`` per usable file."""
    top = outliers.top_outliers(
        _usable(spark, base_dir), RADIUS, MIN_NEIGHBORS, TOP_K, keys=FILE,
        order_id="line_no", carry=("line_no",),
    )
    return top.select("file_name", "rank", "line_no", "x", "y", "neighbors")


def smallest_cells_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """``file_name, rank, i, j, size``: the ``K`` smallest cells of each usable file."""
    cells = grid.cell_counts(_usable(spark, base_dir), RADIUS, keys=FILE)
    return grid.smallest_cells(cells, TOP_K, keys=FILE).select("file_name", "rank", "i", "j", "size")


@dataclass
class FileJobResult:
    """Per-file summary plus the lists of top outliers and smallest cells that a job has."""

    summary: DataFrame
    top_outliers: DataFrame | None
    smallest_cells: DataFrame | None


def _stored(spark: SparkSession, job: str, folder: str | None,
            search: Callable[[SparkSession, str], FileJobResult], base_dir: str) -> DataFrame:
    """Run ``search``, store its tables and return the summary as stored.

    ``folder`` (default: a fresh one) gets the tables ``summary``,
    ``top_outliers``, ``smallest_cells`` and ``elapsed``, which has
    ``file_name`` and ``elapsed_ms``: the time from the start until the rows of
    that file were stored. One job works on all files side by side, so they
    finish together.
    """
    folder = (folder or run_folder(spark, job)).rstrip("/")
    start = time.perf_counter()
    found = search(spark, base_dir)
    for name in ("summary", "top_outliers", "smallest_cells"):
        table = getattr(found, name)
        if table is not None:
            table.write.parquet(f"{folder}/{name}")
    elapsed_ms = (time.perf_counter() - start) * 1000.0
    summary = spark.read.schema(found.summary.schema).parquet(f"{folder}/summary")
    summary.select("file_name", F.lit(elapsed_ms).alias("elapsed_ms")).write.parquet(f"{folder}/elapsed")
    return summary


def _with_validation(checks: DataFrame, summary: DataFrame, columns: list[str]) -> DataFrame:
    checks = checks.select("file_name", "ok", "first_bad_line_no")
    joined = checks.join(summary, "file_name", "left")
    return joined.select(
        "file_name",
        F.col("ok").alias("valid"),
        "first_bad_line_no",
        *[F.when(F.col("ok"), F.col(c)).alias(c) for c in columns],
    )


def outlier_report_files(spark: SparkSession, base_dir: str) -> FileJobResult:
    """The combined job once per file: validation, exact search, grid summary."""
    lines = _lines(spark, base_dir)
    checks = pf.file_validation(lines)
    # The usable points feed the count, the search and the grid branches;
    # checkpointing them once (in the session's checkpoint folder) keeps the
    # branches from each re-parsing and re-validating every line.
    checkpoint_root(spark)
    points = pf.usable_file_points(lines, checks).withColumnRenamed("line_id", "id").checkpoint()
    report = outliers.outlier_report(
        points.select("file_name", "id", "line_no", "x", "y"), RADIUS, MIN_NEIGHBORS, TOP_K,
        exact_limit=EXACT_LIMIT, keys=FILE, order_id="line_no",
    )
    summary = _with_validation(
        checks, report.summary, ["n_points", "n_outliers", "n_sure", "n_uncertain"]
    )
    return FileJobResult(summary, report.top_outliers, report.smallest_cells)


def outlier_report_job(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """``file_name, valid, first_bad_line_no, n_points, n_outliers, n_sure, n_uncertain``.

    The top outliers, the smallest cells and the elapsed time of every file
    are stored beside the summary in ``folder``.
    """
    return _stored(spark, "outlier_report_job", folder, outlier_report_files, base_dir)


def approx_outlier_files(spark: SparkSession, base_dir: str) -> FileJobResult:
    """The approximation-only job once per file (legacy truncating rule)."""
    lines = _lines(spark, base_dir)
    checks = pf.file_validation(lines)
    points = pf.usable_file_points(lines, checks)
    cells = grid.cell_counts(points, APPROX_RADIUS, "truncate", keys=FILE)
    hoods = grid.cell_neighborhoods(cells, keys=FILE)
    counts = grid.approx_outlier_summary(hoods, APPROX_MIN_NEIGHBORS, keys=FILE)
    n_cells = cells.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_cells"))
    summary = _with_validation(
        checks, n_cells.join(counts, "file_name"), ["n_cells", "n_sure", "n_uncertain"]
    )
    listed = grid.smallest_cells(cells, APPROX_TOP_K, keys=FILE)
    return FileJobResult(summary, None, listed)


def approx_outlier_job(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """``file_name, valid, first_bad_line_no, n_cells, n_sure, n_uncertain``.

    The smallest cells and the elapsed time of every file are stored beside
    the summary in ``folder``.
    """
    return _stored(spark, "approx_outlier_job", folder, approx_outlier_files, base_dir)


def exact_outlier_files(spark: SparkSession, base_dir: str) -> FileJobResult:
    """The exact-only job once per file, with no size limit."""
    lines = _lines(spark, base_dir)
    checks = pf.file_validation(lines)
    points = pf.usable_file_points(lines, checks).withColumnRenamed("line_id", "id")
    counts = saved(
        neighbor_counts(points, RADIUS, cap=MIN_NEIGHBORS, keys=FILE, carry=("line_no",)), "exact_outlier_files"
    )
    is_out = F.col("neighbors") < MIN_NEIGHBORS
    per_file = counts.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.sum(F.when(is_out, 1).otherwise(0)).cast("long").alias("n_outliers"),
        F.min(F.when(is_out, F.col("neighbors"))).alias("min_neighbors_seen"),
    )
    summary = _with_validation(checks, per_file, ["n_points", "n_outliers", "min_neighbors_seen"])
    top = grid.ranked(
        counts.filter(is_out), [F.col("neighbors").asc(), F.col("line_no").asc()], TOP_K, keys=FILE
    )
    return FileJobResult(summary, top, None)


def exact_outlier_file_job(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """``file_name, valid, first_bad_line_no, n_points, n_outliers, min_neighbors_seen``.

    The top outliers and the elapsed time of every file are stored beside the
    summary in ``folder``.
    """
    return _stored(spark, "exact_outlier_file_job", folder, exact_outlier_files, base_dir)


def point_file_top_cells_per_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per usable file and rank, the smallest cells under both cell rules, side by side.

    Cell numbers are whole doubles, so coordinates of any size have a cell.
    """
    points = _usable(spark, base_dir)
    found = None
    for rule in ("shift", "truncate"):
        cells = points.select("file_name", whole_cell("x", RADIUS, rule).alias("i"), whole_cell("y", RADIUS, rule).alias("j"))
        cells = cells.groupBy("file_name", "i", "j").agg(F.count(F.lit(1)).alias("size"))
        top = grid.smallest_cells(cells, TOP_K, keys=FILE).select(
            "file_name", "rank", *[F.col(c).alias(f"{rule}_{c}") for c in ("i", "j", "size")]
        )
        found = top if found is None else found.join(top, ["file_name", "rank"], "full")
    return found
