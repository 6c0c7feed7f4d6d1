"""Scans of texts with very many hits, against plain restatements. Credentials and license lines are made up for the tests."""

import os
import random
import re
import time
from collections import defaultdict

import pytest

from pointsift.llm import language, licenses, packing, secrets

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = ["token: abc123XYZ", "token = 'ab'", "AKIA" + "Q7" * 9, "AKIAQ7", "0a1b" * 7, "é😀", " ", "\n", "-", "x", 'api_key":"k_9.=-Zz', "passwd:secret=longer12"]


def base_spans(text):
    found = []
    for order, p in enumerate(secrets.PATTERNS):
        for m in re.finditer(p.regex, text):
            if len(m[p.value_group]) >= p.least:
                found.append((m.start(), order, m.end(), p.kind))
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_base_secrets_equal_python_matches_on_random_texts(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 60))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string").repartition(4)
    found = secrets.find_secrets(docs, patterns=secrets.PATTERNS)
    for r in found.collect():
        assert [(s.kind, s.start, s.end) for s in r.secrets] == base_spans(texts[r.doc_id])
        raw = texts[r.doc_id].encode()
        assert all(raw[s.byte_start : s.byte_end].decode() == texts[r.doc_id][s.start : s.end] for s in r.secrets)
    live = {r.doc_id: [s for s in r.secrets if s.live] for r in found.collect()}
    for r in secrets.mask_live_secrets(docs, found).collect():
        text, at, out = texts[r.doc_id], 0, ""
        for s in live[r.doc_id]:
            out, at = out if s.start < at else out + text[at : s.start] + "[secret]", max(at, s.end)
        assert r.text == out + text[at:]


def test_copies_of_one_text_do_not_make_its_secret_an_example(spark):
    rows = [(i, "token: onlyOnce77", f"s{i}") for i in range(9)] + [(10 + i, f"{i} token: inManuals77", f"s{i}") for i in range(9)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id // 10: r.secrets[0].live for r in found} == {0: True, 1: False}


def test_thousands_of_secrets_in_one_text_take_time_in_proportion(spark):
    def seconds(count):
        text = " ".join(f"token: value{i:06d}" for i in range(count))
        docs = spark.createDataFrame([(1, text, "a")], "doc_id long, text string, source string")
        began = time.perf_counter()
        masked = secrets.mask_live_secrets(docs, secrets.find_secrets(docs)).first().text
        assert masked == " ".join(["[secret]"] * count)
        return time.perf_counter() - began

    seconds(10)
    assert seconds(40_000) < 3 * seconds(10_000) + 3


def test_accepted_licenses_equal_a_comparison_of_all_intervals():
    rng = random.Random(2)
    for _ in range(300):
        accepted, kept = licenses._Accepted(), []
        for _ in range(40):
            first = rng.randint(0, 30)
            past = first + rng.randint(1, 12)
            free = not any(a <= first and past <= b for a, b in kept)
            assert accepted.add(first, past) == free
            kept += [(first, past)] * free


def test_thousands_of_license_mentions_take_time_in_proportion():
    scanner = licenses.Scanner(licenses.signature_rules())

    def seconds(count):
        began = time.process_time()
        words, found = scanner.scan("released under the MIT license and " * count)
        assert words == 6 * count and sum(d[4] for d in found) == count
        return time.process_time() - began

    # Four times the mentions take four times as long, while comparing each with all others would take sixteen times.
    fastest = lambda count: min(seconds(count) for _ in range(3))
    assert fastest(32_000) < 10 * fastest(8_000)


@pytest.mark.parametrize("text", ["½ ²", "①②", "Ⅷ", "12 _ .", ""])
def test_texts_of_signs_have_no_letter(text):
    assert not language.has_letter(text) and language.has_letter(text + "中")


def test_very_short_texts_leave_little_padding(spark):
    docs = spark.createDataFrame([(i, "a b") for i in range(4000)], "doc_id long, text string").repartition(2)
    rows = packing.pack(docs, VOCABULARY, limits=packing.Limits(segments=1024), with_ids=False).collect()
    room = defaultdict(int)
    for r in rows:
        room[r.sequence_id] += r.length
    padded = sum(n if n & (n - 1) == 0 else 1024 for n in room.values())
    assert sum(room.values()) == 12_000 and padded < 12_000 * 1.02


@pytest.mark.parametrize("limits", [{"tokens": 0}, {"segments": 0}, {"loss_tokens": 0}])
def test_limits_that_hold_nothing_are_refused(limits):
    with pytest.raises(ValueError):
        packing.Limits(**limits)
