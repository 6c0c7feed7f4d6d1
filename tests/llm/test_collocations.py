"""Collocations against counts over all phrases. Texts are made up for the tests."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from pointsift.llm import collocations, queries
from pointsift.llm.collocations import PairCounter, collocations as mine

SCHEMA = "doc_id long, text string, lang string, n long, `code` string"


def expected(rows, least, longest):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inner = {q for p, a in often.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p) for q in [p[i:j]] if a >= f[q]}
        for p, a in often.items():
            if p not in inner:
                cuts = [(1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                out.add((lang, " ".join(p), a, f[p[:k]], f[p[k:]], totals[lang], score))
    return out


def made_up(seed, docs=120):
    rng = random.Random(seed)
    words = ["the", "The", "old", "mill", "river", "é", "no gap", "x\x1cy", "中文"] + [f"w{i}" for i in range(30)]
    weights = [40 / (i + 1) for i in range(len(words))]
    phrases = ["by the old mill river road", "once upon a time", "zig zag"]
    rows = []
    for _ in range(docs):
        parts = [rng.choice(phrases) if rng.random() < 0.1 else rng.choices(words, weights)[0] for _ in range(rng.randint(0, 150))]
        rows.append(("".join(p + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\r\n", "?"]) for p in parts), rng.choice(["en", "en", "en", "fr", None])))
    return rows + [(None, "en"), ("", None), (" .. \n", "fr"), ("alone " * 60, "de")] + rows[:3]


@pytest.mark.parametrize("ranked", [1, 12, 1 << 16])
def test_phrases_equal_counts_over_all_phrases(spark, ranked):
    rows = made_up(ranked)
    table = spark.createDataFrame([(i, t, g, 1, "x") for i, (t, g) in enumerate(rows)], SCHEMA).repartition(4)
    got = [tuple(r) for r in mine(table, least=8, longest=5, ranked=ranked).collect()]
    wanted = expected(rows, 8, 5)
    assert len({len(p.split(" ")) for _, p, *_ in wanted}) >= 3 and len(got) == len(set(got))
    assert set(got) == wanted


def test_texts_without_frequent_phrases_give_none(spark):
    assert mine(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mine(spark.createDataFrame([(1, "a b c", "en", 0, None)], SCHEMA)).count() == 0


def test_dense_tiles_count_like_sorted_pairs(monkeypatch):
    monkeypatch.setattr(collocations, "BATCH", 3000)
    monkeypatch.setattr(collocations, "DENSE", 500)
    rng = np.random.default_rng(3)
    ids = np.where(rng.random(20_000) < 0.8, rng.integers(0, 40, 20_000), rng.integers(0, 5000, 20_000))
    ids[rng.random(20_000) < 0.05] |= collocations.UNRANKED | 1 << 50
    counter, got = PairCounter(), Counter()
    parts = [*counter.add(ids)]
    assert counter.tiles
    parts += counter.finish()
    for codes, left, right, counts in parts:
        for pair, n in zip(zip(left.tolist(), right.tolist()), counts.tolist()):
            got[pair] += n
    assert got == Counter((a, b) for a, b in zip(ids[:-1].tolist(), ids[1:].tolist()) if a and b)


def test_the_table_query_ranks_each_language(spark, sf001):
    got = queries.document_phrases(spark, sf001)
    assert [t for _, t in got.dtypes] == ["string", "bigint", "string", *["bigint"] * 5]
    rows = got.collect()
    for lang in {r.lang for r in rows}:
        own = sorted((r for r in rows if r.lang == lang), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, len(own) + 1)) and len(own) <= 2000
        assert own == sorted(own, key=lambda r: (-r.score, -r.a, r.phrase.encode()))


def test_stripes_add_up_to_the_counts_of_all_pairs():
    rng = np.random.default_rng(8)
    size = 60_000
    left, right = (np.where(rng.random(size) < 0.5, rng.integers(1, 50, size), rng.integers(1, 200_000, size)) for _ in range(2))
    left[::97] |= collocations.UNRANKED
    batches = []
    for part in range(0, size, 15_000):
        ids = np.stack([left, right, np.zeros(size, dtype=np.int64)], axis=1)[part : part + 15_000].ravel()
        counter = PairCounter()
        batches += [collocations._striped(*found) for found in [*counter.add(ids), *counter.finish()] if len(found[0])]
    table = pa.Table.from_batches(batches).sort_by("stripe")
    got = Counter()
    for codes, *sides, counts in collocations._summed(iter(table.to_batches(max_chunksize=500))):
        assert all(n == 0 for n in map(got.__getitem__, zip(*(x.tolist() for x in sides))))
        got.update(dict(zip(zip(*(x.tolist() for x in sides)), counts.tolist())))
    assert got == Counter(zip(left.tolist(), right.tolist()))


def test_adding_up_takes_no_more_memory_for_larger_batches():
    cells = np.arange(4096)
    row = collocations._striped(cells, cells, cells, np.ones(4096, dtype=np.int64))

    def peak(rows):
        batch = pa.Table.from_batches([row] * rows).combine_chunks().to_batches()[0]
        tracemalloc.start()
        found = [x for x in collocations._summed(iter([batch])) if len(x[0])]
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert [x[3].tolist() for x in found] == [[rows] * 4096]
        return most

    assert peak(1200) < 1.5 * peak(300)
