"""Rule-based document filtering as a short-circuit cascade.

A document goes as soon as one rule rejects it, so the order of the rules
decides how much work is done. On a sample, every rule's running time and
share of rejections are measured; rules then run in the order of rejections
per second.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField

from pointsift.llm.batches import annotate, quoted

class Measures:
    """Measures of one whole text, each computed when a rule first asks for it. Null counts as a text without words."""

    def __init__(self, text: str | None):
        self.data = (text or "").encode()
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Characters in words, which is all but ASCII white space."""
        return len(self.text) - sum(map(self.text.count, " \t\n\v\f\r"))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, "#*$%&|<>"))

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = [x for x in self.data.split(b"\n") if x and x.split(None, 1)]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words that lie in a run of five words found more than once."""
        windows = list(zip(*(islice(self.words, i, None) for i in range(5))))
        if len(set(windows)) == len(windows):
            return 0
        counts, covered, free = Counter(windows), 0, 0
        for i, w in enumerate(windows):
            if counts[w] > 1:
                covered += i + 5 - max(free, i)
                free = i + 5
        return covered

    @cached_property
    def shouting(self) -> int:
        return self.data.count(b"!")


@dataclass(frozen=True)
class Rule:
    """``rejects`` says whether a document goes."""

    name: str
    rejects: Callable[[Measures], bool]


#: Rejected: texts of a few words; texts full of repeated passages or lines; markup, tables and
#: symbol noise; shouting; and words far longer or shorter than prose has.
RULES = (
    Rule("few_words", lambda m: m.n_words < 10),
    Rule("repeated_passages", lambda m: 100 * m.n_repeat_words > 20 * m.n_words),
    Rule("repeated_lines", lambda m: 10 * m.n_dup_lines > 3 * (m.data.count(b"\n") + 1)),
    Rule("symbols", lambda m: 10 * m.n_symbols > m.n_words),
    Rule("shouting", lambda m: 10 * m.shouting > m.n_words),
    Rule("word_length", lambda m: not 2 * m.n_words <= m.word_chars <= 15 * m.n_words),
)


def cascade_order(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text", key: str = "doc_id", sample: int = 2000) -> list[Rule]:
    """The rules by rejections per second, measured on about ``sample`` documents drawn by a hash of ``key``.

    The order changes only how soon a document goes, never whether it does.
    """
    share = int(min(1.0, sample / max(docs.count(), 1)) * 1e6)
    drawn = docs.where(F.pmod(F.xxhash64(F.col(quoted(key)).cast("string"), F.lit("rules")), F.lit(1_000_000)) < share)
    rules = tuple(rules)

    def start():
        def run(texts):
            found = []
            for i, rule in enumerate(rules):
                began = time.perf_counter_ns()
                rejected = sum(rule.rejects(Measures(t)) for t in texts)
                found.append((i, rejected, time.perf_counter_ns() - began))
            return [[";".join(f"{i},{r},{n}" for i, r, n in found)] + [None] * (len(texts) - 1)]

        return run

    seen = [[0, 1] for _ in rules]
    for row in annotate(drawn, [text], [StructField("seen", StringType())], start, []).where("seen is not null").collect():
        for i, rejected, spent in (map(int, part.split(",")) for part in row["seen"].split(";")):
            seen[i][0] += rejected
            seen[i][1] += spent
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: (-seen[i][0] / seen[i][1], seen[i][1]))]


def apply_rules(docs: DataFrame, rules: Sequence[Rule], text: str = "text", measures: Sequence[str] = (), carry: list[str] | None = None) -> DataFrame:
    """Add ``kept`` and ``rejected_by``, the first rule in order that rejects the whole text (null if kept).

    ``measures`` names measures to add as columns for every document; those
    that the rules have not needed are computed for that purpose only.
    """
    rules = tuple(rules)

    def start():
        def run(texts):
            found = [Measures(t) for t in texts]
            by = [next((r.name for r in rules if r.rejects(m)), None) for m in found]
            return [[b is None for b in by], by, *[[getattr(m, name) for m in found] for name in measures]]

        return run

    fields = [StructField("kept", BooleanType()), StructField("rejected_by", StringType())]
    return annotate(docs, [text], fields + [StructField(m, LongType()) for m in measures], start, carry)
