"""Packing by patterns: every piece placed once, close to the fewest sequences. Texts are made up for the tests."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from pointsift.llm import queries
from pointsift.llm.pattern_packing import best_fit, full_patterns, pack_patterns, plan_sequences

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, length string, `piece` int"


@pytest.fixture(scope="module")
def library():
    return pytest.importorskip("tokenizers").Tokenizer.from_file(VOCABULARY)


def used(plan, size):
    counts = np.zeros(size + 1, dtype=np.int64)
    for group in plan:
        assert group.repeats > 0 and 0 < sum(group.lengths) <= size
        np.add.at(counts, list(group.lengths), group.repeats)
    return counts


@pytest.mark.parametrize("seed", range(12))
def test_plans_use_every_piece_and_few_sequences(seed):
    rng = np.random.default_rng(seed)
    size = int(rng.choice([1, 2, 7, 64, 200]))
    counts = rng.integers(0, [2, 9, 5000][seed % 3], size + 1) * (rng.random(size + 1) < rng.choice([0.1, 1.0]))
    counts[0] = 0
    tokens = int(counts @ np.arange(size + 1))
    for plan in (plan_sequences(counts), best_fit(counts)):
        assert (used(plan, size) == counts).all()
    sequences = sum(g.repeats for g in plan_sequences(counts))
    large = int(counts[size // 2 + 1 :].sum())
    assert sequences <= max(-(-tokens // size), large) * 1.05 + 2


def test_patterns_are_all_ways_to_fill_a_sequence():
    wanted = {(a, b, 12 - a - b) for a in range(13) for b in range(13) if a >= b >= 12 - a - b >= 0}
    assert {tuple(p) for p in full_patterns(12).tolist()} == wanted


@pytest.mark.parametrize("size", [16, 64])
def test_pieces_hold_whole_documents(spark, library, size):
    rng = random.Random(size)
    texts = ["", None, "é 中文 <|endoftext|>"] + [" ".join(rng.choices(["old", "mill", "x", "river"], k=rng.randint(1, 90))) for _ in range(300)]
    docs = [(i, t, "clash", 3) for i, t in enumerate(texts)]
    rows = pack_patterns(spark.createDataFrame(docs, SCHEMA).repartition(5), VOCABULARY, size=size).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text, *_ in docs:
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert [t for r in pieces for t in r.ids] == ids and [r.piece for r in pieces] == list(range(-(-len(ids) // size)))
        assert all(r.length == size for r in pieces[1:])
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
    for inside in by_sequence.values():
        inside.sort(key=lambda r: r.offset)
        assert [r.offset for r in inside] == [sum(p.length for p in inside[:k]) for k in range(len(inside))]
        assert sum(r.length for r in inside) <= size
    assert len(by_sequence) <= sum(r.length for r in rows) / size * 1.03 + 2


def test_no_documents_and_repeated_rows(spark):
    assert pack_patterns(spark.createDataFrame([], SCHEMA), VOCABULARY).count() == 0
    twice = spark.createDataFrame([(1, "old mill", "", 0)] * 2 + [(None, None, None, None)], SCHEMA)
    rows = pack_patterns(twice, VOCABULARY, with_ids=False).collect()
    assert sorted((r.doc_id or 0, r.length) for r in rows) == [(0, 1), (1, 3), (1, 3)]
    assert len({(r.sequence_id, r.offset) for r in rows}) == 3


def test_the_table_query_returns_plain_columns(spark, sf0001):
    types = dict(queries.pack_whole_documents(spark, sf0001).dtypes)
    assert types == {"doc_id": "bigint", "piece": "int"} | dict.fromkeys(("start", "length", "ids_crc32", "sequence_id", "offset"), "bigint")
