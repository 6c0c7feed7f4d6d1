"""Text quality from document statistics, by histogram gradient-boosted trees.

Trees are grown on binned statistics, so that a split is chosen from one
histogram per feature. The trained trees are flattened into arrays, and all
trees are followed for all rows of a batch at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from pointsift.llm.batches import annotate, quoted

#: The statistics of a document, in the order in which ``statistics`` returns them.
STATISTICS = (
    "log_words", "mean_word_bytes", "distinct_words", "top_word", "words_per_line", "repeated_lines", "bars", "exclamations",
    "marks", "capitals", "digits", "stops", "other_punctuation", "non_ascii", "capital_words", "marked_words",
)
_MARKS, _BAR, _BANG, _STOPS = (np.frombuffer(x, dtype=np.uint8) for x in (b"#$%&*<>@^~=+{}[]\\/_", b"|", b"!", b".,;:?'\"()-"))
_MARKED = tuple(b"#$%&*<>|!")


def statistics(text: str | None) -> list[float]:
    """The statistics of a whole text; all zero for null and for texts without words."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, size = len(words), len(data)
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    distinct: dict[bytes, int] = {}
    for w in words:
        distinct[w] = distinct.get(w, 0) + 1
    lines = [x for x in data.split(b"\n") if x and not x.isspace()]
    capitals, digits, ascii_all = counts[65:91].sum(), counts[48:58].sum(), counts[33:127].sum()
    bars, bangs, marks, stops = (counts[x].sum() for x in (_BAR, _BANG, _MARKS, _STOPS))
    others = ascii_all - capitals - digits - counts[97:123].sum() - bars - bangs - marks - stops
    upper = sum(c for w, c in distinct.items() if len(w) > 1 and w.isupper())
    marked = sum(c for w, c in distinct.items() if w[-1] in _MARKED)
    return [
        float(np.log1p(n)), sum(len(w) * c for w, c in distinct.items()) / n, len(distinct) / n, max(distinct.values()) / n,
        n / len(lines), 1 - len(set(lines)) / len(lines), bars / n, bangs / n, marks / n, capitals / size, digits / size,
        stops / n, others / n, counts[128:].sum() / size, upper / n, marked / n,
    ]


@dataclass(frozen=True)
class Trees:
    """All trees as arrays over their nodes; a leaf points to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``x``."""
        at = np.broadcast_to(self.roots, (len(x), len(self.roots)))
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            at = np.where(x[rows, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
        return 1 / (1 + np.exp(-(self.base + self.value[at].sum(axis=1))))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, least: int = 10, smooth: float = 1.0) -> Trees:
    """Boost ``trees`` trees on the log loss of labels 0 and 1.

    Without rows every text scores 0.5; with one label only, scores lie near it.
    """
    base = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    nodes: list[list[float]] = []
    roots: list[int] = []
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins)[1:-1])) for c in x.T] if len(x) else []
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)], axis=1) if len(x) else np.zeros((0, 0), int)
    offsets, score = np.arange(x.shape[1]) * bins, np.full(len(y), base)

    def histogram(rows: np.ndarray, weight: np.ndarray) -> np.ndarray:
        flat = (binned[rows] + offsets).ravel()
        return np.bincount(flat, np.repeat(weight[rows], x.shape[1]), minlength=bins * x.shape[1]).reshape(-1, bins).cumsum(axis=1)

    def grow(rows: np.ndarray, slope: np.ndarray, bend: np.ndarray, level: int) -> int:
        me, g, h = len(nodes), slope[rows].sum(), bend[rows].sum()
        nodes.append([0, 0.0, me, me, -rate * g / (h + smooth)])
        if level < depth and len(rows) >= 2 * least:
            gs, hs, ns = histogram(rows, slope), histogram(rows, bend), histogram(rows, np.ones(len(y)))
            gain = gs**2 / (hs + smooth) + (g - gs) ** 2 / (h - hs + smooth) - g**2 / (h + smooth)
            gain[(ns < least) | (len(rows) - ns < least)] = 0
            f, b = np.unravel_index(int(gain.argmax()), gain.shape)
            if gain[f, b] > 1e-6 and b < len(edges[f]):
                down = binned[rows, f] <= b
                nodes[me][:2] = f, edges[f][b]
                nodes[me][2] = grow(rows[down], slope, bend, level + 1)
                nodes[me][3] = grow(rows[~down], slope, bend, level + 1)
                return me
        score[rows] += nodes[me][4]
        return me

    if len(y) and 0 < y.sum() < len(y):
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-score))
            roots.append(grow(np.arange(len(y)), chance - y, chance * (1 - chance), 0))
    table = np.array(nodes or np.zeros((0, 5)), dtype=np.float64)
    whole = lambda i: table[:, i].astype(np.int64)
    return Trees(whole(0), table[:, 1], whole(2), whole(3), table[:, 4], np.array(roots, dtype=np.int64), depth, base)


def train(docs: DataFrame, labels: DataFrame, learn: Column, text: str = "text", key: str = "doc_id", label: str = "quality", sample: int = 20_000) -> Trees:
    """Fit on about ``sample`` whole texts among the labelled rows where ``learn`` holds.

    ``labels`` has ``key`` and ``label`` (0 or 1; others are passed over). The
    rows are drawn by a hash of the key. Only their statistics are gathered.
    """
    known = labels.where(learn & F.col(quoted(label)).isin(0, 1)).select(F.col(quoted(key)).alias("key"), F.col(quoted(label)).cast("int").alias("label"))
    share = int(min(1.0, sample / max(known.count(), 1)) * 1e6)
    drawn = known.where(F.pmod(F.xxhash64(F.col("key").cast("string"), F.lit("quality")), F.lit(1_000_000)) < share)

    def start():
        return lambda texts: [[statistics(t) for t in texts]]

    # The draw is bounded by ``sample``, so it can go to every task.
    texts = docs.select(docs[quoted(key)].alias("key"), docs[quoted(text)].alias("text")).join(F.broadcast(drawn), "key")
    rows = annotate(texts, ["text"], [StructField("x", ArrayType(DoubleType()))], start, ["key", "label"]).collect()
    rows.sort(key=lambda r: (str(r["key"]), r["label"], r["x"]))
    x = np.array([r["x"] for r in rows], dtype=np.float64).reshape(-1, len(STATISTICS))
    return fit(x, np.array([r["label"] for r in rows], dtype=np.float64))


def score_quality(docs: DataFrame, trees: Trees, text: str = "text", carry: list[str] | None = None, column: str = "score") -> DataFrame:
    """Add the probability, from 0 to 1, that a whole text is good. Null and empty texts are scored as texts without words."""

    def start():
        return lambda texts: [trees.score(np.array([statistics(t) for t in texts], dtype=np.float64))]

    return annotate(docs, [text], [StructField(column, DoubleType())], start, carry)
