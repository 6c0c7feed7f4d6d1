"""Dealing rows out to shards on a consistent-hash ring with bounded loads.

Every shard owns many points of the ring, and a row belongs to the first point
at or after its hash. A full shard takes no more rows; those that come to it
go on clockwise to the next shard with room. Loads are therefore bounded by
construction, and a change of the shard count moves few rows.

The ring is cut into equal arcs. Where the rows of an arc end up depends only
on how many rows each arc has, so the walk round the ring runs on one small
number per arc, whatever the size of the table.
"""

from __future__ import annotations

import bisect
import hashlib
import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointsift.llm.batches import quoted, unused_name


#: The ring has 2**ARC_BITS arcs; the counts and the plan have about as many rows, however large the table is.
ARC_BITS = 14


def ring(shards: int, points: int) -> list[tuple[int, int]]:
    """Sorted (64-bit position, shard) of ``points`` points per shard.

    A shard's points depend on its own number alone, so adding a shard leaves
    the points of all others where they were.
    """
    at = lambda s, p: int.from_bytes(hashlib.blake2b(f"{s}/{p}".encode(), digest_size=8).digest(), "big")
    return sorted((at(s, p), s) for s in range(shards) for p in range(points))


def walk(counts: dict[int, int], places: list[tuple[int, int]], room: list[int]) -> Iterator[tuple[int, int, int, int, int]]:
    """Send each arc's rows clockwise to shards with room.

    Yields (arc, first rank, rank after the last, shard, first slot). In round
    ``r`` the rows still without a place try the ``r``-th point after the
    start of their arc, so a shard's room goes to the rows nearest to it.
    """
    starts = [p for p, _ in places]
    point = {arc: bisect.bisect_left(starts, arc << (64 - ARC_BITS)) for arc in counts}
    left, used = dict(sorted(counts.items())), [0] * len(room)
    for step in range(len(places)):
        for arc, count in left.items():
            shard = places[(point[arc] + step) % len(places)][1]
            taken = min(count, room[shard] - used[shard])
            if taken:
                first = counts[arc] - count
                yield arc, first, first + taken, shard, used[shard]
                used[shard] += taken
                left[arc] -= taken
        left = {arc: count for arc, count in left.items() if count}
        if not left:
            return


def assign_shards(
    df: DataFrame, key: str, shards: int, spare: float = 0.0, points: int = 64, ties: list[Column] | None = None
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within the shard).

    A shard holds at most ``(1 + spare)`` times its even share of the rows;
    with no spare room the counts of any two shards differ by at most one.
    Existing columns named ``shard`` or ``slot`` are replaced. Null keys and
    repeated keys take part like any other row; ``ties`` orders rows of equal
    key, so that the result does not depend on the order of the rows.

    The table is shuffled once, by arc; one count per arc comes to Spark's
    driver and goes back as the plan.
    """
    if shards < 1 or points < 1 or spare < 0:
        raise ValueError("shards and points must be positive and spare must not be negative")
    df = df.select([df[quoted(c)] for c in df.columns if c.lower() not in ("shard", "slot")])
    spot, arc, rank, at = (unused_name(df.columns, n) for n in ("ring_spot", "ring_arc", "ring_rank", "ring_plan"))
    rows = df.withColumn(spot, F.xxhash64(df[quoted(key)].cast("string")))
    rows = rows.withColumn(arc, F.shiftrightunsigned(spot, 64 - ARC_BITS))
    counts = {r[0]: r[1] for r in rows.groupBy(arc).count().collect()}
    total = sum(counts.values())
    if spare:
        room = [math.ceil((1 + spare) * total / shards)] * shards
    else:
        room = [total // shards + (s < total % shards) for s in range(shards)]
    plan = df.sparkSession.createDataFrame(
        [(x[0], x[1:]) for x in walk(counts, ring(shards, points), room)],
        f"{at}_arc long, {at} struct<first: long, past: long, shard: int, slot: long>",
    )
    within = Window.partitionBy(arc).orderBy(spot, F.col(quoted(key)), *(ties or []))
    ranked = rows.withColumn(rank, F.row_number().over(within).cast("long") - 1)
    here = (F.col(arc) == F.col(f"{at}_arc")) & (F.col(rank) >= F.col(f"{at}.first")) & (F.col(rank) < F.col(f"{at}.past"))
    return ranked.join(F.broadcast(plan), here).select(
        *[F.col(quoted(c)) for c in df.columns],
        F.col(f"{at}.shard").alias("shard"),
        (F.col(f"{at}.slot") + F.col(rank) - F.col(f"{at}.first")).alias("slot"),
    )
