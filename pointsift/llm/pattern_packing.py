"""Packing documents whole into as few sequences as possible, planned from the histogram of their lengths.

A pattern is a choice of a few lengths that fill a sequence exactly.
Non-negative least squares finds how often each pattern must be repeated to
use up the histogram. The repeats are rounded, and what they leave over is
packed by best fit, longest first. Both steps see only how many pieces there
are of each length, so the plan costs the same for any number of documents.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from pointsift.llm.batches import quoted, text_or_empty
from pointsift.llm.components import saved
from pointsift.llm.tokens import rank_encoder

#: The fit adds at most so many patterns at a time, from the best so many, and so often.
ADDED, SEARCHED, ROUNDS = 1024, 4000, 60
IDS = StructField("ids", ArrayType(LongType()))


@dataclass(frozen=True)
class Sequences:
    """``repeats`` sequences that all hold the pieces ``lengths``, in this order."""

    repeats: int
    lengths: tuple[int, ...]


def full_patterns(size: int) -> np.ndarray:
    """All choices of up to three lengths that add up to ``size``, one per row, longest first; 0 stands for no piece."""
    first, second = np.meshgrid(np.arange(size + 1), np.arange(size + 1), indexing="ij")
    third = size - first - second
    valid = (first >= second) & (second >= third) & (third >= 0)
    return np.stack([first[valid], second[valid], third[valid]], axis=1)


def fit_repeats(counts: np.ndarray, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``patterns`` and how often to repeat each, so that they come close to using ``counts[length]`` pieces.

    An active-set method: patterns that would lower the error most join, no two
    with a common length at a time, and those whose repeats turn negative leave.
    """
    scale = max(counts[1:].max(initial=0), 1)
    target = counts / scale
    target[0] = 0
    active, missing = np.zeros(0, dtype=np.int64), target
    best = (np.inf, active, np.zeros(0))
    for _ in range(ROUNDS):
        gain = np.append(0.0, missing[1:])[patterns].sum(axis=1)
        gain[active] = 0
        taken, joining = np.zeros(len(counts), dtype=bool), []
        for p in np.argsort(-gain, kind="stable")[:SEARCHED]:
            if gain[p] <= 1e-9 or len(joining) == ADDED:
                break
            lengths = patterns[p][patterns[p] > 0]
            if not taken[lengths].any():
                taken[lengths] = True
                joining.append(p)
        if not joining:
            break
        active = np.append(active, joining)
        while True:
            uses = np.zeros((len(counts), len(active)))
            for column in patterns[active].T:
                np.add.at(uses, (column, np.arange(len(active))), 1)
            uses[0] = 0
            repeats = np.linalg.solve(uses.T @ uses + 1e-9 * np.eye(len(active)), uses.T @ target)
            if (repeats > 0).all():
                break
            active = active[repeats > 0]
        missing = target - uses @ repeats
        error = float((missing**2).sum())
        if error > 0.999 * best[0]:
            break
        best = (error, active, repeats * scale)
    return best[1], best[2]


def best_fit(counts: np.ndarray) -> list[Sequences]:
    """Pack ``counts[length]`` pieces of each length, longest first, each where it leaves the least room."""
    size = len(counts) - 1
    open_rooms: list[int] = []
    waiting: dict[int, list[Sequences]] = {}

    def keep(group: Sequences) -> None:
        room = size - sum(group.lengths)
        if room not in waiting:
            waiting[room] = []
            insort(open_rooms, room)
        waiting[room].append(group)

    for length in range(size, 0, -1):
        left = int(counts[length])
        while left:
            at = bisect_left(open_rooms, length)
            if at == len(open_rooms):
                each = min(left, size // length)
                keep(Sequences(left // each, (length,) * each))
                left %= each
                continue
            room = open_rooms[at]
            group = waiting[room].pop()
            if not waiting[room]:
                del waiting[room], open_rooms[at]
            each = min(left, room // length)
            filled = min(group.repeats, left // each)
            keep(Sequences(filled, group.lengths + (length,) * each))
            if group.repeats > filled:
                keep(Sequences(group.repeats - filled, group.lengths))
            left -= filled * each
    return [g for groups in waiting.values() for g in groups]


def plan_sequences(counts: Sequence[int]) -> list[Sequences]:
    """Sequences that hold exactly ``counts[length]`` pieces of every length up to the last index, the size of a sequence."""
    left = np.array(counts, dtype=np.int64)
    left[0] = 0
    size = len(left) - 1
    plan = [Sequences(int(left[size]), (size,))] if left[size] else []
    left[size] = 0
    patterns = full_patterns(size)
    chosen, repeats = fit_repeats(left.astype(np.float64), patterns)
    order = np.argsort(-repeats, kind="stable")
    chosen = [Counter(int(v) for v in patterns[p] if v) for p in chosen[order]]
    # With few documents most repeats lie below one, and rounding them up wastes room.
    roundings = [np.round(repeats[order]), np.floor(repeats[order])]
    return plan + min((_rounded(left, chosen, times) for times in roundings), key=lambda p: sum(g.repeats for g in p))


def _rounded(counts: np.ndarray, patterns: Sequence[Counter], repeats: np.ndarray) -> list[Sequences]:
    """The patterns as often as the pieces allow, ``repeats`` times at most, and the rest packed by best fit."""
    left, plan = counts.copy(), []
    for need, wanted in zip(patterns, repeats):
        times = min(int(wanted), *(int(left[v]) // n for v, n in need.items()))
        if times > 0:
            plan.append(Sequences(times, tuple(need.elements())))
            for v, n in need.items():
                left[v] -= times * n
    return plan + best_fit(left)


class _Places:
    """Where the n-th piece of a length goes: runs of equal pieces of one pattern, found by binary search."""

    def __init__(self, plan: Sequence[Sequences], size: int):
        taken, rows, first = np.zeros(size + 1, dtype=np.int64), [], 0
        for group in plan:
            offset = 0
            for length, each in Counter(group.lengths).items():
                rows.append((length, taken[length], each, first, offset))
                taken[length] += each * group.repeats
                offset += each * length
            first += group.repeats
        self.runs = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
        self.starts = np.searchsorted(self.runs[:, 0], np.arange(size + 2))

    def find(self, lengths: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence number and offset of each piece."""
        low, high = self.starts[lengths], self.starts[lengths + 1]
        while (high - low > 1).any():
            middle = (low + high) // 2
            after = self.runs[middle, 1] <= order
            low, high = np.where(after, middle, low), np.where(after, high, np.maximum(middle, low + 1))
        _, start, each, first, offset = self.runs[low].T
        nth = order - start
        return first + nth // each, offset + nth % each * lengths


def _pieces(docs: DataFrame, vocabulary: str, text: str, key: str, size: int, separator: int, with_ids: bool) -> DataFrame:
    """One row per piece, with the ``block`` it was cut in and its place ``nth`` among that block's pieces of its length."""
    source = docs.select(docs[quoted(key)].alias("document"), text_or_empty(text).alias("text"))
    fields = [StructField("piece", IntegerType()), *[StructField(n, LongType()) for n in ("start", "length", "ids_crc32", "block", "nth")]]
    fields += [IDS] * with_ids
    schema = StructType([source.schema[0], *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, block, seen = rank_encoder(vocabulary), TaskContext.get().partitionId(), [0] * (size + 1)
        end = np.array([separator], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for name, body in zip(*[c.to_pylist() for c in batch.columns]):
                ids = encoder.ids(body) + end
                total = len(ids) // 4
                cuts = [0, *range(total % size or size, total + 1, size)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    part = ids[4 * a : 4 * b]
                    rows.append((name, piece, a, b - a, zlib.crc32(part), block, seen[b - a], *([np.frombuffer(part, "<u4")] * with_ids)))
                    seen[b - a] += 1
            if rows:
                types = [batch.column(0).type, pa.int32(), *[pa.int64()] * 5, *[pa.list_(pa.int64())] * with_ids]
                yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows), types)], names=schema.names)

    return source.mapInArrow(run, schema)


def pack_patterns(
    docs: DataFrame, vocabulary: str, text: str = "text", key: str = "doc_id", size: int = 1024, separator: int = 2, with_ids: bool = True
) -> DataFrame:
    """Pack all documents into as few sequences of at most ``size`` tokens as the plan finds; one row per piece.

    A document is its token ids followed by ``separator``; null counts as the
    empty text. Only documents longer than ``size`` are cut, into pieces of
    ``size`` tokens behind a first one that may be shorter. Repeated rows are
    documents of their own.

    Returns ``key``, ``piece`` (from 0), ``start``, ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset`` within the sequence and, with ``with_ids``,
    ``ids``. Texts are read once; the driver gets one count per length.
    """
    if size < 1:
        raise ValueError(f"a sequence must hold a token at least, got {size!r}")
    pieces = saved(_pieces(docs, vocabulary, text, key, size, separator, with_ids))
    per_block = pieces.groupBy("length", "block").agg(F.count("*").alias("pieces"))
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = saved(per_block.select("length", "block", "pieces", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before")))
    counts = np.zeros(size + 1, dtype=np.int64)
    for length, found in before.groupBy("length").agg(F.sum("pieces")).collect():
        counts[length] = found
    places = _Places(plan_sequences(counts), size)
    kept = ["document", "piece", "start", "length", "ids_crc32"]
    ordered = pieces.join(before.drop("pieces"), ["length", "block"]).select(*kept, *["ids"] * with_ids, (F.col("nth") + F.col("before")).alias("order"))
    placed = [StructField(n, LongType()) for n in ("sequence_id", "offset")]
    schema = StructType([*[pieces.schema[c] for c in kept], *placed, *[IDS] * with_ids])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = places.find(batch.column(kept.index("length")).to_numpy(), batch.column(batch.num_columns - 1).to_numpy())
            columns = [*batch.columns[: len(kept)], *map(pa.array, found), *batch.columns[len(kept) : -1]]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return ordered.mapInArrow(run, schema).withColumnRenamed("document", key)
