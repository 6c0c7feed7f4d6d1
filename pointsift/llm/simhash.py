"""Near-duplicate documents by SimHash, with candidates filtered on a ring of segments.

The 64 bits of a fingerprint form a ring of segments. If two fingerprints
differ in at most ``t`` of their bits, then from some segment on, every chain
of consecutive segments stays within its proportional share of ``t``: with
five segments and t = 4, the first segment is equal, the first two differ in
at most one bit, the first three in two, and so on. The shares of the first
two segments give the join key; the longer chains then prune what the key
brings together, and the full distance decides.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from pointsift.llm.batches import annotate, quoted
from pointsift.llm.components import connected_components, saved

BITS = 64
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_AT = np.arange(8) * 256
_BIT = np.uint64(1) << np.arange(BITS, dtype=np.uint64)


def fingerprint(text: str | None, words: int = 4) -> int:
    """SimHash of a whole text over shingles of ``words`` words, as an unsigned number.

    A-Z are lowered and words end at ASCII white space. A bit is set if more
    than half of the shingles' XXH64 values (seed 42) have it. A text of fewer
    words is one shingle; a text without words has fingerprint 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    join, digest = b" ".join, xxhash.xxh64_intdigest
    shingles = map(join, zip(*(islice(found, i, None) for i in range(words)))) if len(found) >= words else [join(found)]
    hashes = np.array([digest(s, 42) for s in shingles], dtype="<u8")
    counts = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_AT).ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    return int(_BIT[counts.ravel() * 2 > len(hashes)].sum())


def ring_segments(distance: int) -> list[tuple[int, int]]:
    """(first bit, width) of the ``distance`` + 1 segments of the ring."""
    cuts = [round(i * BITS / (distance + 1)) for i in range(distance + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _segment(value: Column, first: int, width: int) -> Column:
    return F.shiftrightunsigned(value, first).bitwiseAND(F.lit((1 << width) - 1))


def _chain_holds(difference: Column, start: int, segments: list[tuple[int, int]], distance: int) -> Column:
    """Whether every chain of segments from ``start`` on stays within its share of ``distance``."""
    holds, mask = F.lit(True), 0
    for length in range(1, len(segments) + 1):
        first, width = segments[(start + length - 1) % len(segments)]
        mask |= ((1 << width) - 1) << first
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        holds &= F.bit_count(difference.bitwiseAND(F.lit(signed))) <= length * distance // len(segments)
    return holds


def near_pairs(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct values ``print`` that differ in 1 to ``distance`` bits.

    Each value is sent to one key per segment and, from the other side, to the
    keys that its second segment reaches within the share of two segments. No
    pair is formed between values that have no such key in common.
    """
    segments = ring_segments(distance)
    share = 2 * distance // len(segments)
    if share > 1:
        raise ValueError("two segments may share at most one differing bit")
    value, exact, reached = F.col("print"), [], []
    for start, (first, width) in enumerate(segments):
        after, after_width = segments[(start + 1) % len(segments)]
        head = F.lit(start << 58) + F.shiftleft(_segment(value, first, width), 32)
        tail = _segment(value, after, after_width)
        exact.append(head + tail)
        reached += [head + tail.bitwiseXOR(F.lit(flip)) for flip in [0] + [1 << i for i in range(after_width)] * share]
    left = prints.select(value.alias("a"), F.explode(F.array(*exact)).alias("key"))
    right = prints.select(value.alias("b"), F.explode(F.array(*reached)).alias("other_key"))
    difference = F.col("a").bitwiseXOR(F.col("b"))
    chains = F.lit(False)
    for start in range(len(segments)):
        chains |= (F.shiftrightunsigned("key", 58) == start) & _chain_holds(difference, start, segments, distance)
    close = (F.col("a") < F.col("b")) & chains & (F.bit_count(difference) <= distance)
    return left.hint("merge").join(right, (F.col("key") == F.col("other_key")) & close).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 4, distance: int = 4) -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Two documents are linked if their fingerprints differ in at most
    ``distance`` bits; ``component_id`` is the smallest ``key`` that links
    reach. Null and empty texts have fingerprint 0 and are linked like any
    other. ``key`` must be a whole number; a row without one belongs to its
    component but cannot name it. Rows that repeat a key are rows of one
    document. Equal fingerprints count as one value from the start, so any
    number of copies costs as much as one.
    """

    def start():
        def run(texts):
            return [np.array([fingerprint(t, words) for t in texts], dtype=np.uint64).view(np.int64)]

        return run

    printed = annotate(docs.select(docs[quoted(key)].alias("id"), docs[quoted(text)].alias("text")), ["text"], [StructField("print", LongType())], start, ["id"])
    printed = saved(printed)
    prints = saved(printed.groupBy("print").agg(F.min("id").alias("first_id")))
    groups = connected_components(near_pairs(prints, distance)).withColumnsRenamed({"node": "print", "component": "root"})
    linked = groups.join(prints, "print")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = prints.join(linked.join(smallest, "root").select("print", "component_id"), "print", "left")
    # Stored, so that the last join reads two plain shuffles and Spark can split a fingerprint that very many rows have.
    named = saved(named.select("print", F.coalesce("component_id", "first_id").alias("component_id")))
    digits = F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint")
    return printed.join(named, "print").select(F.col("id").alias(key), digits, "component_id")
