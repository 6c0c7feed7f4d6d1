"""The log of outlier changes against a full recount after every day. All pickups are made up for the test."""

import datetime as dt
import random

from pointsift.plans.stored_queries import log_outlier_changes

SCHEMA = "pickup_id long, ts timestamp_ntz, received_at timestamp_ntz, lat double, lon double, base string"
RADIUS, LEAST = 0.02, 3


def deliveries(days):
    """Arrivals, corrections, lost positions and redelivered copies around a few spots."""
    rng = random.Random(6)
    out = []
    for day in range(1, days + 1):
        for k in range(25):
            pickup = rng.randint(1, 70)
            lat = rng.randint(40, 52) + rng.choice([0.0, 0.015, 0.03])
            lat = rng.choice([None, float("nan"), 1e300]) if rng.random() < 0.2 else lat
            out.append((pickup, dt.datetime(2025, 3, 1), dt.datetime(2025, 3, day, k % 24, pickup % 60, k), lat, -73.0, "B1"))
    return out + out[::9]


def outliers_after(rows, day):
    """Ids of outliers, and every point's full neighbour count."""
    last = {}
    for r in rows:
        if r[2].day <= day and (r[0] not in last or r[2] > last[r[0]][2]):
            last[r[0]] = r
    points = {i: (r[3], r[4]) for i, r in last.items() if r[3] is not None and r[3] == r[3]}
    near = lambda p, q: (p[0] - q[0]) * (p[0] - q[0]) + (p[1] - q[1]) * (p[1] - q[1]) < RADIUS * RADIUS
    counts = {i: sum(near(p, q) for j, q in points.items() if j != i) for i, p in points.items()}
    return {i for i, n in counts.items() if n < LEAST}, counts


def test_every_day_logs_what_changed_and_nothing_twice(spark, scratch_dir):
    rows, path = deliveries(4), f"{scratch_dir}/pickups"
    log = lambda: {tuple(r) for r in log_outlier_changes(spark, path, f"{scratch_dir}/job", RADIUS, LEAST).collect()}
    wanted, before = set(), set()
    for day in range(1, 5):
        now, counts = outliers_after(rows, day)
        date = dt.date(2025, 3, day)
        wanted |= {(date, i, "new", counts[i]) for i in now - before} | {(date, i, "cleared", counts.get(i)) for i in before - now}
        before = now
    assert {c[2] for c in wanted} == {"new", "cleared"} and None in {c[3] for c in wanted}
    spark.createDataFrame([r for r in rows if r[2].day <= 2], SCHEMA).write.parquet(path)
    assert log() == {c for c in wanted if c[0].day <= 2}
    spark.createDataFrame([r for r in rows if r[2].day > 2], SCHEMA).write.mode("append").parquet(path)
    assert log() == wanted
    assert log() == wanted
