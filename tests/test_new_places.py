"""Points that are isolated from the points of the days before."""

import datetime as dt
import random

from pointsift.plans.outliers import isolated_from_past


def test_equals_brute_force(spark):
    rng = random.Random(5)
    start = dt.date(2025, 2, 25)
    rows = [(i, rng.choice([0.0, 1.0, 5e300]) + rng.random(), rng.random() * 2, start + dt.timedelta(days=rng.randrange(12))) for i in range(600)]
    rows += [(1000 + i, 9.0, 9.0, start + dt.timedelta(days=i % 4 + 7)) for i in range(8)]
    points = spark.createDataFrame(rows, "id long, x double, y double, day date")
    found = {(r.id, r.day): r.neighbors for r in isolated_from_past(points, 0.3, 4, 7).collect()}
    wanted = {}
    for i, x, y, day in rows:
        if day >= start + dt.timedelta(days=7):
            n = sum(1 <= (day - d).days <= 7 and (x - a) * (x - a) + (y - b) * (y - b) < 0.3 * 0.3 for _, a, b, d in rows)
            if n < 4:
                wanted[i, day] = n
    assert found == wanted
    assert {0, 2} <= set(found.values())
