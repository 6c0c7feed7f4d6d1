"""Exact byte-level BPE encoding by dynamic programming over prefixes, and decoding.

The BPE encoding of every prefix of a word ends in exactly one token. All
vocabulary tokens that end at a position are found with one suffix automaton
pass; the right one is the token that stays unmerged next to the last token of
the prefix before it. Following these last tokens back from the end of the
word gives its ids, in time linear in the word's length.
"""

from __future__ import annotations

import hashlib
import json
from functools import lru_cache

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField

from pointsift.llm.batches import annotate
from pointsift.llm.tokens import TextEncoder

#: How byte-level BPE vocabularies of this family cut text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: A worker remembers the outcome of at most this many pair tests.
MAX_PAIRS = 400_000


def byte_characters() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies write each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class PrefixEncoder:
    """Encoder and decoder for one byte-level BPE vocabulary file.

    Merges must be numbered in the order in which they apply, as they are in
    every vocabulary trained by merging; another file raises ValueError.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, letters = spec["model"], byte_characters()
        vocab = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", []) if t["special"]}
        self.bytes_of = {i: bytes(letters[c] for c in t) for t, i in vocab.items() if all(c in letters for c in t)}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        newest = -1
        for merge in model["merges"]:
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair, token = (vocab[left], vocab[right]), vocab[left + right]
            if token <= newest or max(pair) >= token:
                raise ValueError(f"{path}: merges are not numbered in the order in which they apply")
            newest = token
            self.halves[token], self.merged[pair] = pair, token
        self.automaton = ahocorasick.Automaton()
        for token, i in vocab.items():
            if i not in self.special.values() and (i not in self.halves or self._first_merge(*self.halves[i]) == i):
                data = self.bytes_of[i]
                self.automaton.add_word(data.decode("latin-1"), (len(data), i))
        self.automaton.make_automaton()
        self.compatible: dict[tuple[int, int], bool] = {}
        self.words = regex.compile(WORDS)

    def _first_merge(self, left: int, right: int) -> int | None:
        """The earliest merge across the border of two tokens while both are being built, if any.

        Of two equal merges the one further left applies first, hence the
        strict comparison on the left side alone.
        """
        first, a, a_ends = None, left, None
        while True:
            b, b_ends = right, None
            while True:
                merge = self.merged.get((a, b))
                if merge is not None and (a_ends is None or merge < a_ends) and (b_ends is None or merge <= b_ends):
                    first = merge if first is None else min(first, merge)
                if b not in self.halves:
                    break
                b, b_ends = self.halves[b][0], b
            if a not in self.halves:
                return first
            a, a_ends = self.halves[a][1], a

    def _fits(self, pair: tuple[int, int]) -> bool:
        if len(self.compatible) >= MAX_PAIRS:
            self.compatible.clear()
        self.compatible[pair] = found = self._first_merge(*pair) is None
        return found

    def encode_word(self, word: bytes) -> list[int]:
        """Ids of one word: the unique last token of each prefix, then back from the end."""
        last, length, done, known = [0] * (len(word) + 1), [0] * (len(word) + 1), 0, self.compatible
        for end, (size, token) in self.automaton.iter(word.decode("latin-1")):
            if end < done:
                continue
            begin = end + 1 - size
            if begin:
                pair = (last[begin], token)
                if not (known[pair] if pair in known else self._fits(pair)):
                    continue
            done = end + 1
            last[done], length[done] = token, size
        ids, at = [], len(word)
        while at:
            ids.append(last[at])
            at -= length[at]
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        """Ids of ordinary text, special tokens not recognised."""
        return [i for word in self.words.findall(text) for i in self.encode_word(word.encode())]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that form no character become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def text_encoder(path: str) -> tuple[PrefixEncoder, TextEncoder]:
    """The encoder of a vocabulary file, built once per worker process."""
    prefix = PrefixEncoder(path)
    return prefix, TextEncoder(prefix.encode, prefix.special)


def encode_and_decode(docs: DataFrame, vocabulary: str, text: str = "text", carry: list[str] | None = None, digests: bool = False) -> DataFrame:
    """Encode every whole text and decode it again.

    Adds ``ids`` (array of token ids) and ``decoded``. With ``digests`` the
    columns are ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256`` (of the UTF-8 text)
    instead, so that no ids travel. A null text counts as empty and has no
    ids. ``vocabulary`` is a path that every executor can open.
    """
    from pyspark.sql.types import ArrayType

    def start():
        prefix, encoder = text_encoder(vocabulary)

        def run(texts):
            coded = [encoder.ids(t or "") for t in texts]
            numbers = [np.frombuffer(c, dtype="<u4") for c in coded]
            decoded = [prefix.decode(n.tolist()) for n in numbers]
            if not digests:
                return numbers, decoded
            sha = hashlib.sha256
            return [len(n) for n in numbers], [sha(c).hexdigest() for c in coded], [sha(d.encode()).hexdigest() for d in decoded]

        return run

    fields = [StructField("ids", ArrayType(LongType())), StructField("decoded", StringType())]
    if digests:
        fields = [StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())]
    return annotate(docs, [text], fields, start, carry)
