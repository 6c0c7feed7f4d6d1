"""What conversations share: the trie of their openings, with totals over every subtree.

A node at depth d is a distinct sequence of first d turns. It is named by its
smallest conversation and its depth. Subtree totals are rolled up by bands of
depths: nodes send their values only to their ancestors within a band, the
totals of the bands' top nodes are completed among themselves in the same way,
and each completed total then goes to the band above it. Rounds grow with the
logarithm of the depth, and a value is copied at most once per depth of a band.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointsift.llm.batches import quoted, text_or_empty
from pointsift.llm.components import saved
from pointsift.llm.ordering import running_totals, sorted_blocks

#: Text that decides where rows with equal turns are dealt to.
HEAD_CHARS = 32


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes`` has one row per node, ``ends`` the node at which each conversation ends.

    Both name a node by ``conversation`` (``node`` in ``ends``), the smallest
    that begins with it, and ``depth``.
    """

    nodes: DataFrame
    ends: DataFrame


def turn_order(turn: str = "turn", role: str = "role", text: str = "text") -> tuple[list[Column], list[Column]]:
    """Sort keys of turns, short and complete: by number, null first, then by role and text."""
    parts = [F.col(quoted(turn)).asc_nulls_first(), text_or_empty(role)]
    return [*parts, F.left(text_or_empty(text), F.lit(HEAD_CHARS))], [*parts, text_or_empty(text)]


def _paths(turns: DataFrame, conversations: DataFrame | None, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """``conversation, depth, node, members, bytes`` for every depth of every conversation, 0 included."""
    key = F.col(quoted(conversation)).alias("conversation")
    known = turns.where(key.isNotNull())
    short, whole = turn_order(turn, role, text)
    said = [text_or_empty(role), text_or_empty(text)]
    keep = [key, F.xxhash64(*said).alias("a"), F.xxhash64(F.lit("second"), *said).alias("b"), F.octet_length(said[1]).cast("long").alias("bytes")]
    blocks = sorted_blocks(known, [key, *short], [key, *whole], keep)
    counted = running_totals(blocks, "conversation", "sum", {"depth": F.lit(1).cast("long")})
    opened = running_totals(counted, "conversation", "bit_xor", {n: F.xxhash64("depth", n) for n in ("a", "b")})
    everyone = blocks.select("conversation")
    if conversations is not None:
        everyone = everyone.union(conversations.where(key.isNotNull()).select(key))
    roots = everyone.distinct().select("conversation", *[F.lit(0).cast("long").alias(n) for n in ("depth", "a", "b", "bytes")])
    openings = saved(opened.select(roots.columns).union(roots))
    nodes = openings.groupBy("depth", "a", "b").agg(F.min("conversation").alias("node"), F.count("*").alias("members"))
    return saved(openings.join(nodes, ["depth", "a", "b"]).select("conversation", "depth", "node", "members", "bytes"))


def _subtree_totals(values: DataFrame, paths: DataFrame, sums: Sequence[str], deepest: int, band: int) -> DataFrame:
    """``node, depth`` and each of ``sums`` over the node's subtree.

    ``values`` has these columns for single nodes, ``paths`` the node of each
    conversation at each depth.
    """
    level = lambda depth: F.floor(depth / band).cast("long")
    totals = [F.sum(s).alias(s) for s in sums]
    routes = paths.groupBy(F.col("conversation").alias("node"), level(F.col("depth")).alias("band")).agg(
        F.collect_list(F.struct("depth", "node")).alias("route")
    )

    def climbed(rows: DataFrame) -> DataFrame:
        """Every value of ``node, depth, band`` at all nodes on its way up within the band."""
        up = F.filter("route", lambda step: step["depth"] <= F.col("depth"))
        steps = rows.join(routes, ["node", "band"]).select(F.explode(up).alias("step"), *sums)
        return steps.groupBy("step.node", "step.depth").agg(*totals)

    within = saved(climbed(values.withColumn("band", level(F.col("depth")))))
    if deepest < band:
        return within
    top = F.col("depth") % band == 0
    higher = (F.col("depth") / band).cast("long").alias("depth")
    complete = _subtree_totals(
        within.where(top).select("node", higher, *sums), paths.where(top).select("conversation", higher, "node"), sums, deepest // band, band
    )
    handed = complete.where("depth > 0").select("node", (F.col("depth") * band).alias("depth"), (F.col("depth") - 1).alias("band"), *sums)
    return saved(within.unionByName(climbed(handed)).groupBy("node", "depth").agg(*totals))


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    band: int = 8,
) -> PrefixTrie:
    """The trie of all conversations' openings.

    ``conversations`` may list further ids, whose conversations have no turns.
    ``nodes`` has ``conversation``, ``depth``, ``parent`` (the parent's
    conversation; null for the root), ``members`` (conversations that begin
    with the node), ``children``, and over the node's subtree ``leaves`` and
    ``shared_bytes``: the text that need not be kept again, as ``members - 1``
    conversations repeat a node's last turn.

    Turns go by ``turn``, null first, then by role and text. Null roles and
    texts are empty; repeated rows are turns of their own. Rows without a
    conversation are passed over, and without any conversation there is no
    node. Openings are told apart by 128-bit checksums.
    """
    if band < 2:
        raise ValueError(f"a band needs two depths at least, got {band!r}")
    paths = _paths(turns, conversations, conversation, turn, role, text)
    own = paths.where("conversation = node").drop("conversation")
    above = paths.select(F.col("conversation").alias("node"), (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    nodes = saved(own.join(above, ["node", "depth"], "left"))
    families = nodes.where("depth > 0").groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("children"))
    nodes = saved(nodes.join(families, ["node", "depth"], "left").withColumn("children", F.coalesce("children", F.lit(0))))
    values = nodes.select(
        "node", "depth", (F.col("children") == 0).cast("long").alias("leaves"), ((F.col("members") - 1) * F.col("bytes")).alias("shared_bytes")
    )
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    totals = _subtree_totals(values, paths.select("conversation", "depth", "node"), ["leaves", "shared_bytes"], deepest, band)
    ends = paths.groupBy("conversation").agg(F.max(F.struct("depth", "node")).alias("last")).select("conversation", "last.node", "last.depth")
    named = nodes.join(totals, ["node", "depth"]).withColumnRenamed("node", "conversation")
    return PrefixTrie(named.select("conversation", "depth", "parent", "members", "children", "leaves", "shared_bytes"), ends)
