"""The trie of conversations against a plain one built in memory. All turns are made up for the tests."""

import hashlib
import random

import pytest

from pointsift.llm import queries
from pointsift.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, `in.node` int"


def expected(rows, more=()):
    """``(smallest member, depth)`` of every node to its parent, members, children, leaves, shared bytes and ended ids."""
    talks = {c: [] for c in more if c is not None}
    for c, turn, role, text, *_ in rows:
        if c is not None:
            talks.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(ts)] for c, ts in talks.items()}
    members = {}
    for c, ts in talks.items():
        for d in range(len(ts) + 1):
            members.setdefault(tuple(ts[:d]), []).append(c)
    out = {}
    for path in members:
        below = [p for p in members if p[: len(path)] == path]
        children = lambda p: sum(1 for q in members if len(q) == len(p) + 1 and q[:-1] == p)
        ended = sorted(c for c in members[path] if len(talks[c]) == len(path))
        out[min(members[path]), len(path)] = (
            min(members[path[:-1]]) if path else None,
            len(members[path]),
            children(path),
            sum(children(p) == 0 for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
            ended,
        )
    return out


def found(trie):
    ended = {}
    for r in trie.ends.collect():
        ended.setdefault((r.node, r.depth), []).append(r.conversation)
    rows = trie.nodes.collect()
    got = {(r.conversation, r.depth): (r.parent, r.members, r.children, r.leaves, r.shared_bytes, sorted(ended.get((r.conversation, r.depth), []))) for r in rows}
    assert len(got) == len(rows)
    return got


def made_up(seed):
    rng = random.Random(seed)
    rows = []
    for c in rng.sample(range(-50, 9000), 60):
        for t in range(rng.choice([1, 2, 3, 5, 9, 12])):
            rows.append((c, None if rng.random() < 0.05 else t, rng.choice(["user", None]), rng.choice(["é", "yes", None, ""]), "x", 1))
    opening = [(None, t, "user", "same", "x", 1) for t in range(3)]
    rows += [(c, *r[1:]) for c in range(9000, 9100) for r in opening] + opening
    rows += [(7, t, "user", str(t % 3), None, None) for t in range(41)] + [(8, t, "user", str(t % 3), None, None) for t in range(30)]
    return rows + rows[:9]


@pytest.mark.parametrize("band", [2, 3, 8])
def test_trie_equals_one_built_in_memory(spark, band):
    rows = made_up(band)
    more = [(c, "x") for c in (7, 20_000, 20_001, None)]
    trie = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), spark.createDataFrame(more, "conv_id long, turn string"), band=band)
    assert found(trie) == expected(rows, [c for c, _ in more])


def test_no_conversation_gives_no_node(spark):
    none = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert none.nodes.count() == 0 and none.ends.count() == 0


def test_digests_join_the_ended_conversations_in_order(spark):
    rows = made_up(1)
    table = spark.createDataFrame(rows, SCHEMA)
    got = queries.trie_of_conversations(table, table)
    assert [t for _, t in got.dtypes] == ["bigint"] * 7 + ["string"]
    digests = {(r.conv_id, r.depth): r.ends_sha256 for r in got.collect()}
    assert digests == {k: hashlib.sha256(",".join(map(str, v[-1])).encode()).hexdigest() for k, v in expected(rows).items()}
