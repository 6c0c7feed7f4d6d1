"""Incremental maintenance of pickup state, cell histogram and exact outliers.

Deliveries arrive in batches. Merging a batch

* updates the current state (latest delivery per ``pickup_id``),
* moves corrected pickups between cells of the stored histogram
  (``-1`` at the old cell, ``+1`` at the new one; empty cells disappear), and
* re-tests only the points near a changed position: a point's neighbour count
  can change only if a pickup appeared, vanished or moved within ``D`` of it,
  and no point of a crowded cell is an outlier. The stored sizes of the cells
  tell which positions have to be read.

A merge stores only what the batch changed; the changes are folded together
when a table is read, and into one folder every few batches. The batch counts
once it is committed, so a stopped job resumes with the next batch. Merging a
batch that is already in the state changes nothing: its rows are not newer
than what is stored.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsift.functions.cells import cell_index
from pointsift.operators.recounts import counted, full_counts, located, open_cells, sparse_cells, surroundings
from pointsift.plans.storage import ChangeLog, CommitLog
from pointsift.session import saved
from pointsift.sources import pickups as src

STATE_SCHEMA = "pickup_id long, ts timestamp_ntz, received_at timestamp_ntz, lat double, lon double, base string"


def _cells_with_points(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("size").cast("long").alias("size")).filter("size != 0")


def _points_left(rows: DataFrame) -> DataFrame:
    """The positions that pickups took up and did not leave again."""
    return _cells_with_points(rows, [c for c in rows.columns if c != "size"])


def _latest_outliers(rows: DataFrame) -> DataFrame:
    """The last word on every id; null ``neighbors`` means that it is no outlier any more."""
    last = rows.groupBy("id").agg(F.max(F.struct("step", "neighbors", "x", "y")).alias("last"))
    return last.select("id", "last.neighbors", "last.step", "last.x", "last.y").filter("neighbors IS NOT NULL")


@dataclass
class MergeSettings:
    radius: float = 0.02
    min_neighbors: int = 10
    keep_histogram: bool = False
    keep_outliers: bool = False
    # With the outliers, also what each batch turned into one or back.
    log_changes: bool = False
    hourly: bool = False


# The hour of ``ts`` without a detour over the session's time zone.
HOUR_OF_EVENT = "make_timestamp_ntz(year(ts), month(ts), day(ts), hour(ts), 0, 0)"


class PickupMerger:
    """Merges batches of raw deliveries into stored tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, settings: MergeSettings):
        self.spark = spark
        self.root = root.rstrip("/")
        self.settings = settings
        self.hist_keys = ["window_start", "i", "j"] if settings.hourly else ["i", "j"]
        self.state = ChangeLog(spark, self.root, "state", STATE_SCHEMA, src.latest_pickups)
        hist_schema = ("window_start timestamp_ntz, " if settings.hourly else "") + "i long, j long, size long"
        self.histogram = ChangeLog(
            spark, self.root, "histogram", hist_schema, lambda rows: _cells_with_points(rows, self.hist_keys))
        self.outliers = ChangeLog(
            spark, self.root, "outliers", "id long, neighbors long, step long, x double, y double", _latest_outliers)
        # With the outliers: where the pickups are, and how many are in each cell.
        self.positions = ChangeLog(spark, self.root, "positions", "id long, x double, y double, size long", _points_left)
        self.cells = ChangeLog(spark, self.root, "cells", "a double, b double, size long", _points_left)
        self.changes = ChangeLog(
            spark, self.root, "outlier_changes", "batch string, id long, change string, neighbors long", lambda rows: rows)
        self.batches = CommitLog(spark, f"{self.root}/batches")
        # The commit log is read once; this object then tracks its own commits.
        self._done = self.batches.committed()
        last = self.batches.last()
        self._seq = 0 if last is None else last[1]

    def merged_batches(self) -> set[str]:
        return set(self._done)

    def merge(self, batch: DataFrame, name: str) -> bool:
        """Merge ``batch`` (raw pickup rows); False when it was merged before."""
        if name in self._done:
            return False
        step = self._seq + 1
        if self.settings.keep_histogram or self.settings.keep_outliers:
            self._merge_moves(self.state.append(self._newer_rows(batch), step), step, name)
        else:
            # Reading the state picks the latest rows, so older ones do no harm and need no search here.
            self.state.append(src.latest_pickups(batch), step)
        self.batches.commit(name, step)
        self._done.add(name)
        self._seq = step
        return True

    def _merge_moves(self, changes: DataFrame, step: int, name: str) -> None:
        # One row per position that a pickup took up or left.
        moves = changes.select(
            F.col("pickup_id").alias("id"),
            F.inline(F.array(
                F.struct("ts", F.col("lat").alias("x"), F.col("lon").alias("y"), F.lit(1).alias("size")),
                F.struct(F.col("old_ts").alias("ts"), F.col("old_lat").alias("x"), F.col("old_lon").alias("y"),
                         F.lit(-1).alias("size")),
            )),
        ).filter(src.valid_position("x", "y"))
        if self.settings.keep_histogram:
            self._merge_histogram(moves, step)
        if self.settings.keep_outliers:
            self._merge_outliers(moves, step, name)

    def _newer_rows(self, batch: DataFrame) -> DataFrame:
        """The batch's rows that replace what is stored, with the time and position they replace."""
        incoming = saved(src.latest_pickups(batch), "merging").alias("n")
        same = F.col("n.pickup_id").eqNullSafe(F.col("o.pickup_id"))
        # Few rows replace others. Finding these by their keys alone spares moving the whole state.
        stored = self.state.rows(self._seq)
        known = saved(stored.select("pickup_id").alias("o").join(incoming.select("pickup_id").alias("n"), same, "left_semi").distinct(), "merging")
        known = stored.alias("o").join(known.alias("n"), same, "left_semi")
        old = src.latest_pickups(known).withColumn("known", F.lit(True)).alias("o")
        newer = F.col("n.received_at").isNotNull() & (
            F.col("o.received_at").isNull() | (F.col("n.received_at") > F.col("o.received_at")))
        return incoming.join(old, same, "left").filter(F.col("o.known").isNull() | newer).select(
            "n.*", *[F.col(f"o.{c}").alias(f"old_{c}") for c in ("ts", "lat", "lon")])

    def _merge_histogram(self, moves: DataFrame, step: int) -> None:
        radius = self.settings.radius
        window = [F.expr(HOUR_OF_EVENT).alias("window_start")] if self.settings.hourly else []
        cells = moves.select(*window, cell_index("x", radius).alias("i"), cell_index("y", radius).alias("j"), "size")
        self.histogram.append(_cells_with_points(cells, self.hist_keys), step)

    def _points_in(self, cells: DataFrame, step: int) -> DataFrame:
        """The points in ``cells`` as of ``step``, with their cell and its columns."""
        rows = located(self.positions.rows(step), self.settings.radius)
        return saved(_points_left(rows.join(cells, ["a", "b"])), "merging")

    def _merge_outliers(self, moves: DataFrame, step: int, name: str) -> None:
        s = self.settings
        moves = located(self.positions.append(moves.select("id", "x", "y", F.col("size").cast("long")), step), s.radius)
        self.cells.append(_points_left(moves.select("a", "b", "size")), step)
        touched = saved(surroundings(moves.select("a", "b").distinct(), s.radius), "merging")
        sizes = saved(self.cells.current(step), "merging")
        asked = touched.join(sparse_cells(sizes, s.radius, s.min_neighbors), ["a", "b"], "left_semi")
        near = self._points_in(open_cells(sizes, s.radius, s.min_neighbors, asked), step)
        few = near.where("open")
        found = few.select("id", "x", "y").join(counted(few, near, s.radius).where(F.col("neighbors") < s.min_neighbors), "id")
        # An outlier that moved or vanished left a touched cell, too.
        stored = located(self.outliers.current(self._seq), s.radius).join(touched, ["a", "b"], "left_semi").select(
            "id", F.col("neighbors").alias("before"), F.col("x").alias("old_x"), F.col("y").alias("old_y"))
        same = F.expr("neighbors <=> before AND x <=> old_x AND y <=> old_y")
        changed = found.join(stored, "id", "full_outer").where(~same)
        changed = self.outliers.append(changed.select("id", "neighbors", F.lit(step).cast("long").alias("step"), "x", "y", "before"), step)
        if s.log_changes:
            self._log_changes(changed, name, step)

    def _log_changes(self, changed: DataFrame, name: str, step: int) -> None:
        """Store who became an outlier or stopped being one; those that stopped get their full count."""
        new = changed.filter("before IS NULL").select("id", F.lit("new").alias("change"), "neighbors")
        cleared = saved(changed.filter("neighbors IS NULL").select("id"), "merging")
        places = saved(_points_left(self.positions.rows(step).join(cleared, "id", "left_semi")), "merging")
        radius = self.settings.radius
        around = saved(surroundings(located(places, radius).select("a", "b").distinct(), radius), "merging")
        counts = full_counts(places, self._points_in(around, step), radius)
        cleared = cleared.join(counts, "id", "left").select("id", F.lit("cleared").alias("change"), "neighbors")
        self.changes.append(new.unionByName(cleared).select(F.lit(name).alias("batch"), "id", "change", "neighbors"), step)

    def current_state(self) -> DataFrame:
        return self.state.current(self._seq)

    def current_histogram(self) -> DataFrame:
        return self.histogram.current(self._seq)

    def outlier_changes(self) -> DataFrame:
        """``batch, id, change, neighbors`` of all batches merged so far; ``change`` is ``new`` or ``cleared``.

        ``neighbors`` is the full count after the batch, null if the pickup has no valid position any more.
        """
        return self.changes.current(self._seq)

    def current_outliers(self) -> DataFrame:
        return self.outliers.current(self._seq).select("id", "neighbors")


def merge_daily(spark: SparkSession, raw: DataFrame, root: str,
                settings: MergeSettings) -> PickupMerger:
    """Merge ``raw`` deliveries day by day (date of ``received_at``), in date order.

    Days already committed under ``root`` are skipped, so calling this again
    after a stop resumes with the first day not yet merged.
    """
    merger = PickupMerger(spark, root, settings)
    day = F.to_date("received_at")
    days = [r[0] for r in raw.select(day.alias("d")).distinct().orderBy("d").collect()]
    done = merger.merged_batches()
    for d in days:
        name = d.isoformat()
        if name in done:
            continue
        # Bounds on the column itself let Spark skip the parts of the files that hold other days.
        arrived = F.col("received_at")
        merger.merge(raw.filter((arrived >= F.lit(d)) & (arrived < F.lit(d + timedelta(days=1)))), name)
    return merger
