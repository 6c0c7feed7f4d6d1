"""Language identification with averaged subword embeddings.

A text is the mean of the embeddings of its hashed subwords (runs of three and
four bytes, spaces marking word ends), and a linear softmax names the language.
Both layers are trained together by stochastic gradient descent. Because the
two layers are linear, prediction needs only their product: one row of class
scores per subword.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DoubleType, StringType, StructField

from pointsift.llm.batches import annotate, quoted

BUCKETS = 4096
#: Punctuation, digits and control characters become spaces, and A-Z are lowered.
_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
#: Letters, and signs such as fractions and Roman numerals that are none.
_SIGN = re.compile(r"[^\W\d_]")
#: What a text without letters, or null, is labelled.
UNKNOWN = "und"


def has_letter(text: str) -> bool:
    return any(m[0].isalpha() for m in _SIGN.finditer(text))


def subword_counts(text: str) -> np.ndarray:
    """How often each hashed subword occurs in the whole text."""
    data = np.frombuffer(b" " + b" ".join(text.encode().translate(_LETTERS).split()) + b" ", dtype=np.uint8).astype(np.uint32)
    if len(data) < 4:
        return np.zeros(BUCKETS)
    three = data[:-2] | data[1:-1] << 8 | data[2:] << 16
    four = three[:-1] | data[3:] << 24
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)
    counts = np.bincount((three * np.uint32(2654435761)) >> shift, minlength=BUCKETS)
    return (counts + np.bincount((four * np.uint32(2246822519)) >> shift, minlength=BUCKETS)).astype(np.float64)


@dataclass(frozen=True)
class LanguageModel:
    """Class scores per subword, the temperature that calibrates them and the least confidence accepted."""

    languages: tuple[str, ...]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its calibrated probability; ``und`` and 0 for null and for texts without letters."""
        if not text or not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        counts = subword_counts(text)
        chances = _softmax((counts @ self.scores / max(counts.sum(), 1) + self.bias)[None] / self.temperature)[0]
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(x: np.ndarray, labels: list[str], dims: int = 16, epochs: int = 60, rejected: float = 0.001, seed: int = 7) -> LanguageModel:
    """Train on subword counts ``x`` (one row per text).

    A fifth of the rows is set aside. On them the temperature is chosen that
    makes the probabilities fit, then the threshold below which a share of
    ``rejected`` of the correctly labelled texts falls, 0.4 at most.
    """
    languages = tuple(sorted(set(labels)))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0)), np.zeros(0), 1.0, 0.0)
    rng = np.random.default_rng(seed)
    x = x.astype(np.float32)
    x /= np.maximum(x.sum(axis=1, keepdims=True), 1)
    y = np.searchsorted(languages, labels)
    weight = (len(y) / len(languages) / np.bincount(y, minlength=len(languages)))[y]
    order = rng.permutation(len(y))
    aside, used = order[: len(y) // 5], order[len(y) // 5 :]
    embed, out = rng.normal(0, 0.1, (BUCKETS, dims)).astype(np.float32), rng.normal(0, 0.1, (dims, len(languages)))
    bias, target = np.zeros(len(languages)), np.eye(len(languages))[y]
    for epoch in range(epochs):
        rate = 4.0 * (1 - epoch / epochs)
        for rows in np.array_split(rng.permutation(used), max(1, len(used) // 32)):
            hidden = x[rows] @ embed
            slope = (_softmax(hidden @ out + bias) - target[rows]) * weight[rows, None] / max(len(rows), 1)
            step = x[rows].T @ (slope @ out.T)
            out -= rate * hidden.T @ slope
            bias -= 0.1 * rate * slope.sum(axis=0)
            embed -= 20 * rate * step
    table = embed @ out
    temperature, threshold = 1.0, 0.0
    if len(aside):
        raw, truth = x[aside] @ table + bias, y[aside]
        loss = lambda t: -np.log(_softmax(raw / t)[np.arange(len(truth)), truth] + 1e-12).mean()
        temperature = float(min(np.geomspace(0.25, 8, 21), key=loss))
        chances = _softmax(raw / temperature)
        right = chances.max(axis=1)[chances.argmax(axis=1) == truth]
        threshold = float(min(np.quantile(right, rejected), 0.4)) if len(right) else 0.0
    return LanguageModel(languages, table, bias, temperature, threshold)


def train(docs: DataFrame, learn: Column, text: str = "text", lang: str = "lang", key: str = "doc_id", per_language: int = 500) -> LanguageModel:
    """Train on about ``per_language`` whole texts of each language among the rows where ``learn`` holds.

    The rows are drawn by a hash of ``key``. Rows without a language or
    without text are passed over; with none left, the model knows no language
    and labels everything ``und``.
    """
    rows = docs.where(learn & F.col(quoted(lang)).isNotNull() & F.col(quoted(text)).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(F.col(quoted(lang)).cast("string")).count().collect()}
    if not sizes:
        return fit(np.zeros((0, BUCKETS)), [])
    share = F.create_map(*[F.lit(v) for name, n in sizes.items() for v in (name, int(min(1.0, per_language / n) * 1e6))])
    drawn = rows.where(F.pmod(F.xxhash64(F.col(quoted(key)).cast("string"), F.lit("language")), F.lit(1_000_000)) < share[F.col(quoted(lang)).cast("string")])

    def start():
        return lambda texts: [[subword_counts(t).astype("<u4").tobytes() for t in texts]]

    sample = drawn.select(F.col(quoted(lang)).cast("string").alias("lang"), F.col(quoted(key)).cast("string").alias("key"), F.col(quoted(text)).alias("text"))
    got = sorted(annotate(sample, ["text"], [StructField("counts", BinaryType())], start, ["lang", "key"]).collect(), key=lambda r: (r["lang"], r["key"] or "", r["counts"]))
    counts = np.array([np.frombuffer(r["counts"], dtype="<u4") for r in got], dtype=np.float32).reshape(-1, BUCKETS)
    return fit(counts, [r["lang"] for r in got])


def identify(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    carry: list[str] | None = None,
    names: tuple[str, str, str] = ("lang_pred", "score", "rejected"),
) -> DataFrame:
    """Add the language, its probability and whether it is rejected to every row, under ``names``, from whole texts.

    Null texts and texts without a letter are ``und`` with score 0 and rejected, as are texts whose
    score is below the model's threshold, which keep their likeliest language.
    """

    def start():
        def run(texts):
            found = [model.predict(t) for t in texts]
            return [f[0] for f in found], [f[1] for f in found], [f[0] == UNKNOWN or f[1] < model.threshold for f in found]

        return run

    fields = [StructField(n, t) for n, t in zip(names, (StringType(), DoubleType(), BooleanType()))]
    return annotate(docs, [text], fields, start, carry)
