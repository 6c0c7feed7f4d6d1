"""License detection by ordered signature rules.

A rule is a regular expression over the words of a text. It is tried only if
its keyword occurs. Detections overlap (a short name lies within the full
grant), so they are sorted by priority and length, and one that lies within an
accepted detection is suppressed.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from pointsift.llm.batches import annotate
from pointsift.llm.signatures import NAMES, TEXTS

#: A-Z are lowered; ASCII characters other than letters and digits end a word.
_WORDS = bytes(b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


@dataclass(frozen=True)
class Rule:
    """``regex`` runs over the lowered words, joined by single spaces, with a space at either end.

    Every match, with these spaces, must contain ``keyword``; texts without it are not searched.
    """

    label: str
    keyword: str
    regex: str
    priority: int


PHRASE_PRIORITY, TEXT_PRIORITY, TOP_PRIORITY = 5, 55, 60

#: What may stand between a name and its version.
VERSION = r"(?: version| ver| v)? ?v?"

#: Text that many keywords share.
STEMS = ("licen", "gpl", "creative", "cc by", "bsd", "permission", "software")

#: Short phrases that name a license in running text.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: How a text refers to a license, from the weakest sign to the strongest; ``{}`` is the license's name.
REFERENCES = (
    (10, r"{}"),
    (20, r"(?:under|by) (?:the )?(?:terms of )?(?:the )?{}"),
    (30, r"(?:licensed|released|distributed|available|published) under (?:the )?(?:terms of )?(?:the )?{}"),
    (40, r"(?:permission is (?:hereby )?granted|you may (?:use|copy|redistribute)(?: \S+){{0,12}}) under (?:the )?(?:terms of )?(?:the )?{}"),
    (50, r"subject to the (?:terms|conditions)(?: and conditions)? of (?:the )?{}"),
)


def required_text(regex: str) -> str:
    """The longest text that every match of ``regex`` contains, with the spaces around it; what may vary or be missing is left out."""
    fixed = re.sub(r"\\.|\[[^]]*\]", "\0", f" {regex} ")
    while "(" in fixed:
        fixed = re.sub(r"\([^()]*\)", "\0", fixed)
    if "|" in fixed:
        raise ValueError(f"alternatives must stand in a group: {regex}")
    fixed = re.sub(r".(?:[?*]|\{[^}]*\})\??", "\0", fixed).replace("+", "\0")
    return max(fixed.split("\0"), key=len)


def signature_rules() -> tuple[Rule, ...]:
    """The phrases, each name of a license under each kind of reference, sentences of license texts, and machine-readable identifiers."""
    spelled = lambda regex: regex.replace("license", "licen[cs]e").replace("@", VERSION)
    rules = [Rule(label, phrase, phrase, PHRASE_PRIORITY) for phrase, label in PHRASES.items()]
    for label, names in NAMES.items():
        for name in map(spelled, names):
            rules += [Rule(label, required_text(name), form.format(name), priority) for priority, form in REFERENCES]
    for label, sentences in TEXTS.items():
        rules += [Rule(label, required_text(s), s, TEXT_PRIORITY) for s in map(spelled, sentences)]
    for label in NAMES:
        identifier = "spdx license identifier " + re.sub("[-.]", " ", label)
        rules.append(Rule(label, identifier, identifier + "(?: only| or later)?", TOP_PRIORITY))
    return tuple(rules)


class _Accepted:
    """Accepted intervals that no other one contains, so starts and ends both grow and one search finds a container."""

    def __init__(self):
        self.starts: list[int] = []
        self.ends: list[int] = []

    def add(self, first: int, past: int) -> bool:
        """Accept the interval unless it lies within an accepted one."""
        at = bisect_right(self.starts, first)
        if at and self.ends[at - 1] >= past:
            return False
        low, high = bisect_left(self.starts, first), bisect_right(self.ends, past)
        self.starts[low:high], self.ends[low:high] = [first], [past]
        return True


class Scanner:
    """Rules by keyword, and keywords by a stem within them, so that most texts are passed after a few searches."""

    def __init__(self, rules: Sequence[Rule]):
        self.by_stem: dict[bytes, dict[bytes, list[Rule]]] = {}
        for rule in rules:
            stem = next((s for s in STEMS if s in rule.keyword), rule.keyword)
            self.by_stem.setdefault(stem.encode(), {}).setdefault(rule.keyword.encode(), []).append(rule)
        self.compiled: dict[str, re.Pattern] = {}

    def candidates(self, line: bytes) -> Iterator[tuple[Rule, re.Pattern]]:
        """The rules whose keyword occurs; each is compiled when a text first needs it."""
        for stem, by_keyword in self.by_stem.items():
            if stem in line:
                for rule in (r for keyword, rules in by_keyword.items() if keyword in line for r in rules):
                    if rule.regex not in self.compiled:
                        self.compiled[rule.regex] = re.compile(rf" (?:{rule.regex})(?= )".encode())
                    yield rule, self.compiled[rule.regex]

    def scan(self, text: str | None) -> tuple[int, list[tuple[str, int, int, int, bool]]]:
        """The number of words, and the detections: label, first word, word after the last, priority, accepted."""
        words = (text or "").encode().translate(_WORDS).split()
        line = b" " + b" ".join(words) + b" "
        spaces = None
        found = set()
        for rule, regex in self.candidates(line):
            for m in regex.finditer(line):
                if spaces is None:
                    spaces = np.flatnonzero(np.frombuffer(line, dtype=np.uint8) == 32)
                first = int(np.searchsorted(spaces, m.start()))
                found.add((rule.label, first, first + m.group().count(b" "), rule.priority))
        accepted = _Accepted()
        order = sorted(found, key=lambda d: (-d[3], d[1] - d[2], d[1], d[0]))
        judged = [(label, first, past, priority, accepted.add(first, past)) for label, first, past, priority in order]
        return len(words), sorted(judged, key=lambda d: (d[1], d[2], d[0], d[3]))


def scan_licenses(docs: DataFrame, text: str = "text", rules: Sequence[Rule] | None = None, carry: list[str] | None = None) -> DataFrame:
    """Add ``n_words`` and ``detections`` to every row, from whole texts.

    A detection has ``label``, ``first_word``, ``past_word``, ``priority`` and
    ``accepted``; suppressed detections stay in the list. Words count from 0.
    Null and empty texts have no words and no detections.
    """
    rules = tuple(rules or signature_rules())

    def start():
        scanner = Scanner(rules)

        def run(texts):
            found = [scanner.scan(t) for t in texts]
            names = ("label", "first_word", "past_word", "priority", "accepted")
            return [f[0] for f in found], [[dict(zip(names, d)) for d in f[1]] for f in found]

        return run

    detection = StructType(
        [
            StructField("label", StringType()),
            StructField("first_word", LongType()),
            StructField("past_word", LongType()),
            StructField("priority", IntegerType()),
            StructField("accepted", BooleanType()),
        ]
    )
    return annotate(docs, [text], [StructField("n_words", LongType()), StructField("detections", ArrayType(detection))], start, carry)
