"""Exact counts of the points within a radius, between blocks of points that lie close together.

Halving the points again and again along their widest axis gives blocks of
bounded size, however dense the points are. Spark deals out the pairs of blocks
that may hold neighbours. Each pair is searched from coarse to fine boxes: a box
within the radius counts as a whole, a box beyond it is dropped, and only points
in boxes that the radius crosses are compared one by one.

Differences, squares and sums never round past each other, so a box judged by
its corners gives the same answer as all of its points, at any magnitude.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointsift.session import saved

#: Coordinates in a block, and in the sample that places the borders of all blocks.
BLOCK_VALUES, SAMPLE_VALUES = 1 << 18, 1 << 20
#: Smaller sets are also cut, into up to so many blocks of at least so many points, to keep all cores busy.
FEW_BLOCKS, SMALL_BLOCK = 16, 4096
#: Points in the boxes of each level, and how many of the smallest boxes are compared with one of them at once.
LEVELS, AT_ONCE = (1024, 128), 8


def splits(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Axis and border of every node of a tree with ``2^depth`` leaves; the halves of node ``i`` are ``2i`` and ``2i + 1``."""
    axes, borders = np.zeros(1 << depth, dtype=np.int64), np.zeros(1 << depth)
    parts = {1: sample}
    for node in range(1, 1 << depth):
        part = parts.pop(node)
        if len(part):
            axes[node] = np.argmax(part.max(axis=0) - part.min(axis=0))
            values = np.sort(part[:, axes[node]])
            # Equal values go to one side, so a border at the least value would split nothing.
            above = np.searchsorted(values, values[0], side="right")
            borders[node] = values[min(max(len(values) // 2, above), len(values) - 1)]
        right = part[:, axes[node]] >= borders[node]
        parts[2 * node], parts[2 * node + 1] = part[~right], part[right]
    return axes, borders


def ordered(points: np.ndarray) -> np.ndarray:
    """An order in which the points of every box lie close together."""
    size = LEVELS[-1]
    while size < len(points):
        size *= 2
    order = np.arange(size)
    padded = np.full((size, points.shape[1]), np.nan)
    padded[: len(points)] = points
    while size > LEVELS[-1]:
        groups = padded[order].reshape(-1, size, points.shape[1])
        axes = np.argmax(np.nan_to_num(np.fmax.reduce(groups, axis=1) - np.fmin.reduce(groups, axis=1)), axis=1)
        values = np.take_along_axis(groups, axes[:, None, None], axis=2)[:, :, 0]
        order = np.take_along_axis(order.reshape(-1, size), np.argsort(values, axis=1, kind="stable"), axis=1).ravel()
        size //= 2
    return order[: len(points)]


def _padded(points: np.ndarray) -> np.ndarray:
    missing = -len(points) % LEVELS[0]
    return np.concatenate([points, np.full((missing, points.shape[1]), np.nan)])


def sums_of_squares(sides: np.ndarray) -> np.ndarray:
    """Sums of squares over the last axis, in the order of the coordinates."""
    total = sides[..., 0] * sides[..., 0]
    for k in range(1, sides.shape[-1]):
        total += sides[..., k] * sides[..., k]
    return total


def _compared(asked: np.ndarray, points: np.ndarray, weights: np.ndarray, limit: float) -> np.ndarray:
    """``weight_near`` by comparing every two points, for a few boxes.

    One matrix product gives all squared distances but for rounding; pairs too
    close to the limit to tell are computed again from their differences.
    """
    a, b = asked - asked[0], points - asked[0]
    aa, bb = sums_of_squares(a), sums_of_squares(b)
    unsure = 2.0**-49 * (a.shape[1] + 4) * (np.fmax.reduce(aa) + np.fmax.reduce(bb))
    if np.isfinite(unsure):
        squares = np.column_stack([a, aa, np.ones(len(a))]) @ np.column_stack([-2 * b, np.ones(len(b)), bb]).T
        near, maybe = squares < limit - unsure, squares < limit + unsure
    else:
        near, maybe = np.zeros((len(a), len(b)), dtype=bool), np.ones((len(a), len(b)), dtype=bool)
    if np.count_nonzero(near) < np.count_nonzero(maybe):
        i, j = np.nonzero(maybe & ~near)
        near[i, j] = sums_of_squares(asked[i] - points[j]) < limit
    # Eight flags are added at once as the bytes of one number; none of these sums passes 255.
    found = near.view(np.uint64).sum(axis=1).view(np.uint8).reshape(-1, 8).sum(axis=1, dtype=np.int64)
    other = np.flatnonzero(weights != 1)
    return found + near[:, other] @ (weights[other] - 1) if len(other) else found


def weight_near(asked: np.ndarray, points: np.ndarray, weights: np.ndarray, limit: float) -> np.ndarray:
    """The weight of all ``points`` at a squared distance below ``limit`` from each point of ``asked``; both are in order."""
    a, b = _padded(asked), _padded(points)
    w = np.concatenate([weights, np.zeros(len(b) - len(points), dtype=np.int64)])
    found = np.zeros(len(a), dtype=np.int64)
    i, j = (x.ravel() for x in np.indices((len(a) // LEVELS[0], len(b) // LEVELS[0])))
    with np.errstate(over="ignore", invalid="ignore"):
        for level, size in enumerate(LEVELS):
            boxes = [[f.reduce(x.reshape(-1, size, x.shape[1]), axis=1) for f in (np.fmin, np.fmax)] for x in (a, b)]
            (low, high), (lowest, highest) = boxes
            near = sums_of_squares(np.maximum(np.maximum(lowest[j] - high[i], low[i] - highest[j]), 0.0)) < limit
            i, j = i[near], j[near]
            whole = sums_of_squares(np.maximum(high[i] - lowest[j], highest[j] - low[i])) < limit
            sums = np.zeros(len(a) // size, dtype=np.int64)
            np.add.at(sums, i[whole], w.reshape(-1, size).sum(axis=1)[j[whole]])
            found += np.repeat(sums, size)
            i, j = i[~whole], j[~whole]
            if level + 1 < len(LEVELS):
                parts = size // LEVELS[level + 1]
                inner, other = (x.ravel() for x in np.indices((parts, parts)))
                i, j = (i[:, None] * parts + inner).ravel(), (j[:, None] * parts + other).ravel()
        a, b, w, small = *(x.reshape(-1, size, x.shape[1]) for x in (a, b)), w.reshape(-1, size), found.reshape(-1, size)
        order = np.argsort(i, kind="stable")
        boxes, starts = np.unique(i[order], return_index=True)
        for box, others in zip(boxes, np.split(j[order], starts[1:])):
            for at in range(0, len(others), AT_ONCE):
                q = others[at : at + AT_ONCE]
                small[box] += _compared(a[box], b[q].reshape(-1, b.shape[2]), w[q].ravel(), limit)
    return found[: len(asked)]


def _open(asked: np.ndarray, points: np.ndarray, weights: np.ndarray, limit: float, enough: int) -> np.ndarray:
    """Which of the ``asked`` points have no ``enough`` weight nearby within their own block."""
    rest = asked.copy()
    for at in range(0, len(points), LEVELS[0]):
        part = slice(at, at + LEVELS[0])
        if asked[part].any():
            rest[part][asked[part]] = weight_near(points[part][asked[part]], points[part], weights[part], limit) < enough
    if rest.any():
        rest[rest] = weight_near(points[rest], points, weights, limit) < enough
    return rest


def rows_of(values: pa.Array, count: int) -> np.ndarray:
    return values.flatten().to_numpy(zero_copy_only=False).reshape(count, -1)


def placed(locations: DataFrame) -> DataFrame:
    """``locations`` with the number of their ``block`` within their set."""
    sizes = {r["_set"]: (r["n"], r["d"]) for r in locations.groupBy("_set").agg(F.count("*").alias("n"), F.max(F.size("_p")).alias("d")).where(F.col("n") >= 2 * SMALL_BLOCK).collect()}
    values = sum(n * d for n, d in sizes.values())
    every = max(1, values // SAMPLE_VALUES)
    sample = locations.where(F.col("_set").isin(list(sizes)) & (F.pmod(F.xxhash64("_p"), F.lit(every)) == 0)).select("_set", "_p").toArrow() if sizes else None
    trees = {}
    for name, (n, d) in sizes.items():
        own = sample.filter(pa.compute.equal(sample["_set"], name))["_p"].combine_chunks()
        blocks = max(n * d / BLOCK_VALUES, min(FEW_BLOCKS, n / SMALL_BLOCK))
        trees[name] = splits(rows_of(own, len(own)) if len(own) else np.zeros((0, d)), int(np.ceil(np.log2(blocks))))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = np.zeros(batch.num_rows, dtype=np.int64)
            for name in batch.column("_set").unique().to_pylist():
                if name in trees:
                    mine = np.flatnonzero(pa.compute.equal(batch.column("_set"), name).to_numpy(zero_copy_only=False))
                    points, (axes, borders) = rows_of(batch.column("_p").take(pa.array(mine)), len(mine)), trees[name]
                    node = np.ones(len(mine), dtype=np.int64)
                    while node[0] < len(axes):
                        node = 2 * node + (points[np.arange(len(mine)), axes[node]] >= borders[node])
                    block[mine] = node
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(block)], names=[*batch.schema.names, "block"])

    found = locations.mapInArrow(place, "_set string, _p array<double>, _w long, _asked boolean, block long")
    # Blocks take more time than their size in bytes tells, so few of them share a part.
    parts = 2 * sum(len(axes) for axes, _ in trees.values())
    return found.repartition(min(parts, 4096), "_set", "block") if trees else found


def _box_distance(side: str) -> Column:
    """Squared distance between the boxes ``low, high`` and ``lowest, highest``, with ``side`` as their distance along axis ``i``."""
    return F.expr(f"aggregate(transform(sequence(0, size(low) - 1), i -> {side}), 0D, (s, v) -> s + v * v)")


def counts_within(locations: DataFrame, radius: float, enough: int | None = None) -> DataFrame:
    """``_set, _p, _n``: the weight within ``radius`` of every asked location, its own included.

    ``locations`` has ``_set`` (string; sets do not meet), distinct coordinates
    ``_p`` of one length in each set, the weight ``_w`` and ``_asked``. With
    ``enough``, locations that are found to have that much weight nearby may be
    left out.
    """
    limit = float(radius) * float(radius)
    names = ["_set", "block", "points", "weights", "asked", "weight", "lowest", "highest", "low", "high"]

    def gather(table: pa.Table) -> pa.Table:
        points = rows_of(table["_p"].combine_chunks(), table.num_rows)
        order = ordered(points)
        points, weights, asked = points[order], table["_w"].to_numpy()[order], table["_asked"].to_numpy()[order].astype(bool)
        if enough is not None:
            asked = _open(asked, points, weights, limit, enough)
        chosen = points[asked]
        boxes = [points.min(axis=0), points.max(axis=0), *([chosen.min(axis=0), chosen.max(axis=0)] if len(chosen) else [None, None])]
        row = [table["_set"][0].as_py(), table["block"][0].as_py(), points.tobytes(), weights.tobytes(), chosen.tobytes(), int(weights.sum()), *boxes]
        return pa.table({n: pa.array([v], t) for n, v, t in zip(names, row, types)})

    types = [pa.string(), pa.int64(), *[pa.binary()] * 3, pa.int64(), *[pa.list_(pa.float64())] * 4]
    schema = "_set string, block long, points binary, weights binary, asked binary, weight long, " + ", ".join(f"{n} array<double>" for n in names[6:])
    blocks = saved(placed(saved(locations, "blocks")).groupBy("_set", "block").applyInArrow(gather, schema), "blocks")

    asking = blocks.where("low IS NOT NULL").select("_set", F.col("block").alias("source"), "low", "high")
    pairs = asking.join(blocks.select("_set", "block", "weight", "lowest", "highest"), "_set")
    pairs = pairs.where(_box_distance("greatest(0D, lowest[i] - high[i], low[i] - highest[i])") < limit)
    whole = _box_distance("greatest(high[i] - lowest[i], highest[i] - low[i])") < limit
    pairs = saved(pairs.select("_set", "source", "block", "weight", whole.alias("whole")), "blocks")
    questions = blocks.where("low IS NOT NULL").select("_set", F.col("block").alias("source"), F.col("asked").alias("points"), F.size("low").alias("d"))
    sent = pairs.where("NOT whole").select("_set", "source", "block").join(questions, ["_set", "source"])
    targets = blocks.select("_set", F.lit(None).cast("long").alias("source"), "block", "points", F.size("lowest").alias("d"), "weights")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = weights = None
        for batch in batches:
            for name, source, _, blob, d, own in zip(*batch.columns):
                given = np.frombuffer(blob.as_buffer(), dtype=np.float64).reshape(-1, d.as_py())
                if not source.is_valid:
                    points, weights = given.copy(), np.frombuffer(own.as_py(), dtype=np.int64)
                    continue
                found = weight_near(given, points, weights, limit)
                yield pa.RecordBatch.from_arrays([pa.array([name.as_py()]), pa.array([source.as_py()]), pa.array([found.tobytes()])], names=["_set", "source", "found"])

    # As many parts as blocks: their size in bytes says little about the time that they take.
    parts = max(1, min(blocks.count(), 4096))
    dealt = targets.unionByName(sent.withColumn("weights", F.lit(None).cast("binary"))).repartition(parts, "_set", "block")
    answers = dealt.sortWithinPartitions("_set", "block", F.asc_nulls_first("source")).mapInArrow(answer, "_set string, source long, found binary")

    def add_up(table: pa.Table) -> pa.Table:
        (points, d), = [(p, d) for p, d in zip(table["points"].to_pylist(), table["d"].to_pylist()) if p is not None]
        points = np.frombuffer(points, dtype=np.float64)
        total = np.full(len(points) // d, sum(x or 0 for x in table["weight"].to_pylist()), dtype=np.int64)
        for found in table["found"]:
            if found.is_valid:
                total += np.frombuffer(found.as_buffer(), dtype=np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(points) + 1, d, dtype=np.int32)), pa.array(points))
        return pa.table({"_set": pa.array([table["_set"][0].as_py()] * len(total)), "_p": lists, "_n": pa.array(total)})

    together = pairs.where("whole").groupBy("_set", "source").agg(F.sum("weight").alias("weight"))
    together = questions.unionByName(answers, allowMissingColumns=True).unionByName(together, allowMissingColumns=True)
    return together.groupBy("_set", "source").applyInArrow(add_up, "_set string, _p array<double>, _n long")
