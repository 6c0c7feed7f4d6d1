"""Streaming jobs over several batches and across a stop, with expected values worked out by hand."""

import datetime as dt

import pytest

from pointsift.plans.merging import MergeSettings, merge_daily

SCHEMA = "pickup_id long, ts timestamp_ntz, received_at timestamp_ntz, lat double, lon double, base string"


def at(hour, minute=0, day=9):
    return dt.datetime(2025, 3, day, hour, minute)


def deliver(spark, folder, rows):
    spark.createDataFrame([(i, t, r, x, y, "B1") for i, t, r, x, y in rows], SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_hourly_windows_do_not_depend_on_the_time_zone(spark, scratch_dir):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([(1, at(2, 10), at(3), 40.0, -73.0, "B1")], SCHEMA)
        merger = merge_daily(spark, rows, f"{scratch_dir}/job", MergeSettings(radius=0.02, keep_histogram=True, hourly=True))
        got = merger.current_histogram()
        assert dict(got.dtypes)["window_start"] == "timestamp_ntz"
        assert [r.window_start for r in got.collect()] == [at(2)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
