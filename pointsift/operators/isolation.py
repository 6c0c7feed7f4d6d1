"""How far every point is from its k-th nearest other point, without a radius.

Points are put into blocks of points that lie close together, and most find
their neighbours within their own block. The distance found there bounds how far
a point must look, so only points near the edge of a block, and remote ones, are
sent to other blocks, and only to those within that distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointsift.operators.blocks import ordered, placed, rows_of, sums_of_squares
from pointsift.session import saved

#: Within a block, points are compared between boxes that make at most this many pairs, with so many boxes at once.
FEW_PAIRS, AT_ONCE = 1 << 12, 8


def _boxes(points: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``points`` in boxes of ``size``, the last one filled with NaN, and the bounds of each box."""
    filled = np.concatenate([points, np.full((-len(points) % size, 2), np.nan)]).reshape(-1, size, 2)
    return filled, np.fmin.reduce(filled, axis=1), np.fmax.reduce(filled, axis=1)


def _apart(low: np.ndarray, high: np.ndarray, lowest: np.ndarray, highest: np.ndarray) -> np.ndarray:
    """Squared distance between boxes."""
    return sums_of_squares(np.maximum(np.maximum(lowest - high, low - highest), 0.0))


def nearest(asked: np.ndarray, reach: np.ndarray, points: np.ndarray, weights: np.ndarray, most: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances and weights of the ``most`` nearest ``points`` of each point of ``asked``, up to ``reach``.

    Missing ones have the distance NaN and the weight 0. Some that are farther may be among them.
    """
    boxes, low, high = _boxes(points, size)
    heavy = np.concatenate([weights, np.zeros(boxes.shape[0] * size - len(points), dtype=np.int64)]).reshape(-1, size)
    all_squares, all_weights = np.full((len(asked), most), np.nan), np.zeros((len(asked), most), dtype=np.int64)
    for at in range(0, len(asked), size):
        own = slice(at, at + size)
        some, limit, squares, found = asked[own], reach[own].copy(), all_squares[own], all_weights[own]
        near = _apart(some.min(axis=0), some.max(axis=0), low, high)
        order = np.argsort(near, kind="stable")
        first, step = 0, AT_ONCE
        while first < len(order):
            # Only a few points look far, so more boxes are taken at once for them.
            far = np.flatnonzero(limit >= near[order[first]])
            others = order[first : first + step]
            others = others[near[others] <= limit.max()]
            if not len(far):
                break
            there = boxes[others].reshape(-1, 2)
            dx, dy = some[far, :1] - there[:, 0], some[far, 1:] - there[:, 1]
            tests = np.concatenate([squares[far], dx * dx + dy * dy], axis=1)
            weighed = np.concatenate([found[far], np.broadcast_to(heavy[others].ravel(), dx.shape)], axis=1)
            chosen = np.argpartition(tests, most - 1, axis=1)[:, :most]
            squares[far], found[far] = np.take_along_axis(tests, chosen, axis=1), np.take_along_axis(weighed, chosen, axis=1)
            # Each of them holds a point at least.
            limit[far] = np.fmin(limit[far], squares[far].max(axis=1))
            first, step = first + step, 2 * step if 4 * len(far) < len(some) else AT_ONCE
    return all_squares, all_weights


def _kth(squares: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """The squared distance within which more than ``k`` points lie; NaN if there are not so many."""
    order = np.argsort(squares, axis=1)
    enough = np.cumsum(np.take_along_axis(weights, order, axis=1), axis=1) > k
    first = np.take_along_axis(order, enough.argmax(axis=1)[:, None], axis=1)
    return np.where(enough[:, -1], np.take_along_axis(squares, first, axis=1)[:, 0], np.nan)


def kth_neighbor_distances(points: DataFrame, k: int) -> DataFrame:
    """``id, kth_distance`` for every point of ``id, x, y``.

    Coincident points are others at distance 0, and equally far ones count one
    by one. The distance is infinite if its square exceeds all doubles, and
    null if there are fewer than ``k`` other points. Coordinates must be finite.
    """
    if k < 1:
        raise ValueError(f"k must be positive, got {k!r}")
    size = max(1, math.isqrt(FEW_PAIRS))
    points = saved(points.select("id", "x", "y"), "isolation")
    places = points.groupBy(F.lit("").alias("_set"), F.array("x", "y").alias("_p")).agg(F.count("*").alias("_w"), F.lit(True).alias("_asked"))

    def gather(table: pa.Table) -> pa.Table:
        own = rows_of(table["_p"].combine_chunks(), table.num_rows)
        order = ordered(own)
        own, weights = own[order], table["_w"].to_numpy()[order]
        with np.errstate(over="ignore", invalid="ignore"):
            squares = _kth(*nearest(own, np.full(len(own), np.inf), own, weights, k + 1, size), k)
        row = [table["block"][0].as_py(), own.tobytes(), weights.tobytes(), squares.tobytes(), own.min(axis=0), own.max(axis=0)]
        return pa.table({n: pa.array([v], t) for n, v, t in zip(names, row, types)})

    names, types = ["block", "points", "weights", "squares", "low", "high"], [pa.int64(), *[pa.binary()] * 3, *[pa.list_(pa.float64())] * 2]
    schema = "block long, points binary, weights binary, squares binary, low array<double>, high array<double>"
    blocks = saved(placed(saved(places, "isolation")).groupBy("_set", "block").applyInArrow(gather, schema), "isolation")
    bounds = blocks.select("block", "low", "high").collect()
    numbers, lows, highs = [r["block"] for r in bounds], np.array([r["low"] for r in bounds]), np.array([r["high"] for r in bounds])

    def numbers_in(blob: pa.Scalar) -> np.ndarray:
        return np.frombuffer(blob.as_buffer(), dtype=np.float64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every point that may have nearer neighbours in other blocks, for those blocks and its own."""
        for batch in batches:
            for block, blob, found in zip(*batch.columns):
                own, reach = numbers_in(blob).reshape(-1, 2), np.nan_to_num(numbers_in(found), nan=np.inf, posinf=np.inf)
                _, low, high = _boxes(own, size)
                farthest = np.maximum.reduceat(reach, np.arange(0, len(reach), size))
                outside = np.zeros(len(own), dtype=bool)
                with np.errstate(over="ignore"):
                    for i in [*(i for i, n in enumerate(numbers) if n != block.as_py()), numbers.index(block.as_py())]:
                        if numbers[i] == block.as_py():
                            chosen = np.flatnonzero(outside)
                        else:
                            some = np.flatnonzero(np.repeat(_apart(low, high, lows[i], highs[i]) <= farthest, size)[: len(own)])
                            chosen = some[_apart(own[some], own[some], lows[i], highs[i]) <= reach[some]]
                            outside[chosen] = True
                        if len(chosen):
                            yield pa.RecordBatch.from_arrays(
                                [pa.array([v]) for v in (numbers[i], own[chosen].tobytes(), reach[chosen].tobytes())], names=["block", "points", "reach"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        there = weights = None
        for batch in batches:
            for _, blob, reach, own in zip(*batch.columns):
                given = numbers_in(blob).reshape(-1, 2)
                if own.is_valid:
                    there, weights = given.copy(), np.frombuffer(own.as_py(), dtype=np.int64)
                    continue
                limit = numbers_in(reach)
                with np.errstate(over="ignore", invalid="ignore"):
                    squares, found = nearest(given, limit, there, weights, k + 1, size)
                i, j = np.nonzero((squares <= limit[:, None]) & (found > 0))
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in (given[i, 0], given[i, 1], squares[i, j], found[i, j])], names=["x", "y", "square", "weight"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blob, found in zip(*batch.columns):
                own = numbers_in(blob).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in (own[:, 0], own[:, 1], numbers_in(found))], names=["x", "y", "square"])

    asked = blocks.select("block", "points", "squares").mapInArrow(ask, "block long, points binary, reach binary")
    dealt = blocks.select("block", "points", F.lit(None).cast("binary").alias("reach"), "weights").unionByName(asked, allowMissingColumns=True)
    dealt = dealt.repartition(max(1, min(len(numbers), 4096)), "block").sortWithinPartitions("block", F.col("weights").isNull())
    tests = dealt.mapInArrow(answer, "x double, y double, square double, weight long")
    closer = Window.partitionBy("x", "y").orderBy("square").rowsBetween(Window.unboundedPreceding, 0)
    across = tests.withColumn("seen", F.sum("weight").over(closer)).where(F.col("seen") > k).select("x", "y", "square")
    within = blocks.select("points", "squares").mapInArrow(settle, "x double, y double, square double")
    # NaN is greater than all numbers, so it stays only where no block and no blocks together hold enough points.
    distances = within.unionByName(across).groupBy("x", "y").agg(F.sqrt(F.nanvl(F.min("square"), F.lit(None))).alias("kth_distance"))
    return points.join(distances, ["x", "y"], "left").select("id", "kth_distance")
