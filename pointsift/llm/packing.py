"""Packing examples into training sequences under several limits at once.

Every sequence has room for so many tokens, segments and loss-bearing tokens.
Of the waiting pieces that fit, the one whose demands have the largest dot
product with the sequence's remaining room goes in next, so large pieces come
first and small ones fill the gaps they suit. What is still free then takes
the head of a piece that is cut.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from pointsift.llm.batches import quoted, text_or_empty
from pointsift.llm.tokens import rank_encoder


@dataclass(frozen=True)
class Limits:
    """What one sequence can hold."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError(f"every limit must be 1 or more, got {self}")


class _Waiting:
    """The pieces that wait for a place, with their demands as rows of an array."""

    def __init__(self, limits: Limits, size: int):
        self.room = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=np.float64)
        self.demands, self.pieces, self.size, self.tokens = np.zeros((size, 3)), [], size, 0

    def add(self, piece: tuple) -> None:
        """piece: row, start, ids as bytes, tokens of the document, where loss begins and ends."""
        row, start, ids, total, loss_from, loss_to = piece
        count = len(ids) // 4
        loss = max(0, min(start + count, loss_to) - max(start, loss_from))
        self.demands[len(self.pieces)] = count, 1, loss
        self.pieces.append(piece)
        self.tokens += count

    def take(self, i: int) -> tuple:
        piece, last = self.pieces[i], len(self.pieces) - 1
        self.pieces[i], self.demands[i] = self.pieces[last], self.demands[last]
        self.pieces.pop()
        self.tokens -= len(piece[2]) // 4
        return piece

    def fill(self, tokens: int) -> list[tuple]:
        """The pieces of one sequence of at most ``tokens`` tokens."""
        full = self.room.copy()
        full[0] = tokens
        free, chosen = full.copy(), []
        while self.pieces and free[0] > 0 and free[1] > 0:
            demands = self.demands[: len(self.pieces)]
            match = np.where((demands <= free).all(axis=1), (demands / full) @ (free / full), -1.0)
            best = int(match.argmax())
            if match[best] < 0:
                break
            free -= demands[best]
            chosen.append(self.take(best))
        if self.pieces and free[0] > 0 and free[1] > 0:
            row, start, ids, total, loss_from, loss_to = self.take(int(self.demands[: len(self.pieces), 0].argmax()))
            count = int(min(free[0], len(ids) // 4, max(0, loss_from - start) + free[2]))
            if count:
                chosen.append((row, start, ids[: 4 * count], total, loss_from, loss_to))
            if len(ids) > 4 * count:
                self.add((row, start + count, ids[4 * count :], total, loss_from, loss_to))
        return chosen


def pack(
    docs: DataFrame,
    vocabulary: str,
    text: str = "text",
    key: str = "doc_id",
    prompt: str | None = None,
    limits: Limits = Limits(),
    separator: int = 0,
    waiting: int = 512,
    with_ids: bool = True,
) -> DataFrame:
    """Pack whole texts into sequences; one row per piece.

    A document is its token ids followed by ``separator``; null counts as the
    empty text, whose document is the separator alone. ``prompt`` names a
    column whose text comes first and bears no loss. Pieces never exceed the
    limits and each id lies in exactly one piece.

    Returns ``key``, ``start`` (ids of the document before the piece),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``
    within the sequence, ``loss_tokens`` and, with ``with_ids``, ``ids``. The
    caller pads a sequence to ``limits.tokens`` unless its length is a power
    of two; each task's last tokens go into sequences of such lengths.

    Every task packs its own rows and holds at most ``waiting`` pieces, or as many as
    fill a sequence, so no row moves. Sequence numbers hold the number of the partition; a task that
    runs again packs alike.
    """
    fields = [StructField(n, LongType()) for n in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "loss_tokens")]
    fields += [StructField("ids", ArrayType(LongType()))] * with_ids
    before = text_or_empty(prompt) if prompt else F.lit("")
    source = docs.select(docs[quoted(key)], before.alias("before"), text_or_empty(text).alias("text"))
    schema = StructType([source.schema[0], *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, queue = rank_encoder(vocabulary), _Waiting(limits, waiting + limits.tokens + 1)
        end, number = np.array([separator], dtype="<u4").tobytes(), TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        key_type = None

        def close(pieces: list[tuple]) -> None:
            nonlocal number
            offset = 0
            for name, start, ids, total, loss_from, loss_to in pieces:
                count = len(ids) // 4
                loss = max(0, min(start + count, loss_to) - max(start, loss_from))
                rows.append((name, start, count, zlib.crc32(ids), total, number, offset, loss, *([np.frombuffer(ids, "<u4")] * with_ids)))
                offset += count
            number += 1

        def batch_of() -> pa.RecordBatch:
            columns = list(zip(*rows))
            types = [key_type, *[pa.int64()] * 7, *[pa.list_(pa.int64())] * with_ids]
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, types)], names=schema.names)

        for batch in batches:
            key_type = batch.column(0).type
            for name, first, body in zip(*[c.to_pylist() for c in batch.columns]):
                prefix = encoder.ids(first) if first else b""
                ids = prefix + encoder.ids(body) + end
                total, loss_from = len(ids) // 4, len(prefix) // 4
                at = 0
                while at < total:
                    count = min(total - at, limits.tokens, max(0, loss_from - at) + limits.loss_tokens)
                    piece = (name, at, ids[4 * at : 4 * (at + count)], total, loss_from, total - 1)
                    if count == limits.tokens:
                        close([piece])
                    else:
                        queue.add(piece)
                        if len(queue.pieces) >= waiting and queue.tokens >= limits.tokens:
                            close(queue.fill(limits.tokens))
                    at += count
                if len(rows) >= 5000:
                    yield batch_of()
        while queue.pieces:
            room = limits.tokens if queue.tokens >= limits.tokens else 1 << (queue.tokens.bit_length() - 1)
            close(queue.fill(room))
        if rows:
            yield batch_of()

    return source.mapInArrow(run, schema)
