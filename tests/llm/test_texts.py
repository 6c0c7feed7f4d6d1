"""Operators on single texts and small tables, against plain restatements of what they promise.

All texts, credentials among them, are made up for the tests.
"""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pointsift.llm import bpe, language, licenses, packing, quality, rules, secrets, sharding, simhash

SCHEMA = "doc_id long, text string, lang string, source string, score double, `in_text` string"
WORDS = "the red fox and a grey owl met near some old mill by our quiet river when rain fell on every roof".split()
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ".", ","]) for _ in range(words))


ODD = [
    (1, prose(1, 300), "en", "a", 0.5, "x"),
    (2, prose(1, 300), "en", "b", None, None),
    (2, prose(1, 300), "en", "b", None, None),
    (3, "", "en", None, 1.0, ""),
    (4, None, None, "a", None, None),
    (None, "  \n\t ", None, None, None, None),
    (5, "é<|endoftext|> 中文 x\x1c y  z\n", "fr", "c", 0.0, "t"),
    (6, prose(6, 9000), "en", "a", 0.0, "t"),
    (7, "####", None, "a", 0.0, "t"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def library():
    return pytest.importorskip("tokenizers").Tokenizer.from_file(VOCABULARY)


def test_prefix_encoding_equals_the_library_on_random_strings(library):
    prefix, encoder = bpe.text_encoder(VOCABULARY)
    rng = random.Random(5)
    letters = "  \n\t\r\x0b\x1c\x85\xa0　aabthe'sllvréß01½५_-!?.😀中文"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 16))) for _ in range(5000)]
    texts += ["a" * 5000, " " * 999 + "x", "<|endoftext|>" * 3, "x <|endoftext|> y"]
    for text in texts:
        ids = np.frombuffer(encoder.ids(text), "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids, text
        assert prefix.decode(ids) == text


def test_bpe_round_trip_keeps_every_row(odd, none):
    rows = bpe.encode_and_decode(odd, VOCABULARY).collect()
    assert Counter((r.doc_id, r.text or "") for r in rows) == Counter((r.doc_id, r.decoded) for r in rows)
    assert len(rows) == len(ODD) and rows[0].in_text == "x"
    assert bpe.encode_and_decode(none, VOCABULARY).count() == 0


@pytest.mark.parametrize("limits", [packing.Limits(64, 3, 64), packing.Limits(100, 8, 40), packing.Limits()])
def test_packing_puts_each_id_in_one_piece_within_all_limits(odd, library, limits):
    docs = odd.where("doc_id != 2")
    rows = packing.pack(docs, VOCABULARY, prompt="in_text", limits=limits, waiting=16).collect()
    for doc in docs.collect():
        pieces = sorted((r for r in rows if r.doc_id == doc.doc_id), key=lambda r: r.start)
        ids = [i for r in pieces for i in r.ids]
        parts = [library.encode(t or "", add_special_tokens=False).ids for t in (doc.in_text, doc.text)]
        assert ids == parts[0] + parts[1] + [0]
        assert [r.start for r in pieces] == [sum(r.length for r in pieces[:i]) for i in range(len(pieces))]
        assert sum(r.loss_tokens for r in pieces) == len(parts[1])
    for number in {r.sequence_id for r in rows}:
        inside = sorted((r for r in rows if r.sequence_id == number), key=lambda r: r.offset)
        assert [r.offset for r in inside] == [sum(r.length for r in inside[:i]) for i in range(len(inside))]
        assert sum(r.length for r in inside) <= limits.tokens and len(inside) <= limits.segments
        assert sum(r.loss_tokens for r in inside) <= limits.loss_tokens


def test_packing_of_no_documents_is_empty(none):
    assert packing.pack(none, VOCABULARY).count() == 0


def test_shards_are_even_and_slots_gapless(spark, odd, none):
    many = spark.range(1000).selectExpr("id % 700 as doc_id", "id as slot", "'x' as RING_ARC")
    rows = sharding.assign_shards(many, "doc_id", 7, ties=[F.col("RING_ARC")]).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == 1000 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert sharding.assign_shards(odd, "doc_id", 3).count() == len(ODD)
    assert sharding.assign_shards(none, "doc_id", 3).count() == 0


def test_spare_room_bounds_loads_and_few_rows_move_to_a_new_shard(spark):
    many = spark.range(4000).toDF("doc_id")
    before, after = ({r.doc_id: r.shard for r in sharding.assign_shards(many, "doc_id", n, spare=0.25).collect()} for n in (8, 9))
    assert max(Counter(before.values()).values()) <= 625
    assert sum(before[k] != after[k] for k in before) < 4000 * 0.35


def test_fingerprint_counts_bits_over_shingles():
    xxhash = pytest.importorskip("xxhash")
    for text in ("", "A b", "one two three FOUR five one two three four", prose(3, 50)):
        words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_pairs_equal_brute_force(spark):
    rng = random.Random(8)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for p in list(prints):
        for flips in range(1, 7):
            q = p
            for b in rng.sample(range(64), flips):
                q ^= 1 << b
            prints.append(q)
    signed = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    got = simhash.near_pairs(spark.createDataFrame([(p,) for p in signed], "print long")).collect()
    near = {(a, b) for i, a in enumerate(signed) for b in signed[i + 1 :] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}
    assert len(near) > 200 and {(r.a, r.b) for r in got} == near and len(got) == len(near)


def test_near_duplicates_of_odd_rows(odd, none):
    rows = simhash.near_duplicates(odd).collect()
    groups = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == len(ODD)
    assert groups[1] == groups[2] == 1 and groups[3] == groups[4] == groups[None] == 3 and groups[6] == 6
    assert simhash.near_duplicates(none).count() == 0


def test_secrets_have_exact_places_and_widely_copied_ones_are_examples(spark):
    own, shared = "token = 'abcDEF123456'", "api_key: EXAMPLEKEY99"
    texts = [(i, f"é😀 {shared} end {i}", f"src{i % 4}") for i in range(8)]
    texts += [(8, f"{own} secret: token: abcdefgh", "src1"), (9, None, None), (9, None, None), (None, "AKIA" + "Q" * 16 + " " + "ab12" * 8, "src2")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    found = secrets.find_secrets(docs)
    rows = {r.doc_id: r.secrets for r in found.collect()}
    assert found.count() == len(texts) and rows[9] == []
    assert [(s.kind, s.start, s.end, s.owners, s.repositories, s.live) for s in rows[0]] == [("assign", 3, 24, 4, 8, False)]
    assert [(s.kind, s.start, s.end, s.live) for s in rows[8]] == [("assign", 0, 21, True)]
    assert [(s.kind, s.start, s.end) for s in rows[None]] == [("access", 0, 20), ("hex", 21, 53)]
    masked = {r.doc_id: r.text for r in secrets.mask_live_secrets(docs, found).collect()}
    assert masked[0] == texts[0][1] and masked[8] == "[secret]' secret: token: abcdefgh" and masked[9] is None


def test_licenses_prefer_the_full_reference(odd, none):
    scanner = licenses.Scanner(licenses.signature_rules())
    words, found = scanner.scan("Released under the Apache License, Version 2.0. See CC-BY and the MIT license")
    assert words == 15
    assert [(label, first, past) for label, first, past, _, accepted in found if accepted] == [("apache-2.0", 0, 8), ("cc-by", 9, 11), ("mit", 13, 15)]
    assert ("apache", 3, 5, licenses.PHRASE_PRIORITY, False) in found
    assert len(licenses.signature_rules()) > 200
    assert licenses.scan_licenses(odd).count() == len(ODD) and licenses.scan_licenses(none).count() == 0


def test_rule_measures_equal_plain_counts():
    for seed in range(40):
        rng = random.Random(seed)
        text = "".join(rng.choices(["a", "b", "a b a b a ", " ", "\n", "#", "é|"], k=60))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
        m = rules.Measures(text)
        assert (m.n_words, m.word_chars, m.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (m.n_symbols, m.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))


def test_cascade_order_never_changes_the_verdict(odd, none):
    ordered = rules.cascade_order(odd)
    assert sorted(r.name for r in ordered) == sorted(r.name for r in rules.RULES)
    verdicts = [Counter((r.doc_id, r.kept) for r in rules.apply_rules(odd, o).collect()) for o in (ordered, ordered[::-1])]
    assert verdicts[0] == verdicts[1] and sum(verdicts[0].values()) == len(ODD)
    assert rules.apply_rules(none, rules.cascade_order(none)).count() == 0


def test_trees_learn_an_interaction_and_score_without_training_rows():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    trees = quality.fit(x[:3000], y[:3000])
    assert ((trees.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95
    assert quality.fit(np.zeros((0, 3)), np.zeros(0)).score(x[:2]).tolist() == [0.5, 0.5]


def test_quality_separates_noise_from_prose(spark, odd, none):
    clean = [(i, prose(i, 80)) for i in range(0, 120)]
    noise = [(i, " ".join(w + "$$$" for w in prose(i, 80).split())) for i in range(120, 240)]
    docs = spark.createDataFrame(clean + noise, "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "if(doc_id < 120, 1, 0) quality").union(spark.createDataFrame([(1000, None)], "doc_id long, quality int"))
    trees = quality.train(docs, labels, F.col("doc_id") % 4 != 0)
    held = quality.score_quality(docs.where("doc_id % 4 = 0"), trees).collect()
    assert all((r.score > 0.5) == (r.doc_id < 120) for r in held)
    scores = quality.score_quality(odd, trees).collect()
    assert len(scores) == len(ODD) and all(0 <= r.score <= 1 for r in scores)
    assert quality.train(none, labels, F.lit(True)).score(np.zeros((1, len(quality.STATISTICS)))) == [0.5]


def test_language_of_held_out_texts(spark, odd, none):
    other = "der rote fuchs und eine graue eule trafen sich nahe der alten mühle am stillen fluss".split()
    texts = [(i, prose(i, 30), "en") for i in range(100)]
    texts += [(i, " ".join(random.Random(i).choices(other, k=30)), "de") for i in range(100, 200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    model = language.train(docs, F.col("doc_id") % 4 != 0)
    found = language.identify(docs.where("doc_id % 4 = 0"), model).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 49
    assert {r.doc_id: (r.lang_pred, r.rejected) for r in language.identify(odd, model).collect() if r.doc_id in (3, 4, 7)} == {
        3: ("und", True), 4: ("und", True), 7: ("und", True)
    }
    assert language.identify(odd, language.train(none, F.lit(True))).where("lang_pred != 'und'").count() == 0


def test_checksum_folds_match_zlib(spark):
    from pointsift.llm.queries import _fold

    rows = spark.range(50).select("id", _fold("id", 5).alias("fold")).collect()
    assert all(r.fold == zlib.crc32(str(r.id).encode()) % 5 for r in rows)
