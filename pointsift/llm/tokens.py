"""Byte-level BPE token ids of whole texts, with repeated words encoded once.

A byte-level BPE tokenizer never joins a space that precedes a printing
character to what stands before it. Texts are therefore cut there, and the ids
of each distinct piece are remembered by the worker.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np

#: A worker remembers at most this many pieces, each of at most this many characters.
MAX_PIECES, MAX_PIECE_CHARS = 250_000, 48

_BEFORE_WORD = re.compile(r"(?= \S)")


class _Irregular(Exception):
    """A piece starts with white space, so the plain cut at spaces does not hold."""


class _Pieces(dict):
    """Ids, as little-endian unsigned 32-bit bytes, of a space followed by the key."""

    def __init__(self, encode: Callable[[str], Iterable[int]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[0].isspace():
            raise _Irregular
        ids = np.array(self.encode(" " + piece), dtype="<u4").tobytes()
        if len(piece) <= MAX_PIECE_CHARS:
            if len(self) >= MAX_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class TextEncoder:
    """Token ids of texts, given a function that encodes one piece of ordinary text.

    ``special`` maps the strings of special tokens to their ids; such a string
    in a text becomes that one id, as the tokenizers library does by default.
    """

    def __init__(self, encode: Callable[[str], Iterable[int]], special: dict[str, int] | None = None):
        self.encode = encode
        self.pieces = _Pieces(encode)
        self.special = {k: np.array([v], dtype="<u4").tobytes() for k, v in (special or {}).items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if special else None

    def ids(self, text: str) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit integers."""
        if self.cut and any(s in text for s in self.special):
            return b"".join(self.special.get(part) or self._plain(part) for part in self.cut.split(text) if part)
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if not text:
            return b""
        pieces, known = text.split(" "), self.pieces
        try:
            first = np.array(self.encode(pieces[0]), dtype="<u4").tobytes() if pieces[0] else b""
            return first + b"".join([known[p] for p in pieces[1:]])
        except _Irregular:
            return b"".join(
                known[p[1:]] if p[0] == " " and len(p) > 1 and not p[1].isspace() else np.array(self.encode(p), dtype="<u4").tobytes()
                for p in _BEFORE_WORD.split(text)
                if p
            )


@lru_cache(maxsize=2)
def rank_encoder(path: str) -> TextEncoder:
    """The encoder of a byte-level BPE vocabulary file, built once per worker process.

    It merges by the ranks in the file and gives the ids that the tokenizers
    library gives for the same file without added special tokens.
    """
    import json

    import tiktoken

    from pointsift.llm.bpe import WORDS, byte_characters

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    letters = byte_characters()
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", []) if t["special"]}
    ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    words = tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    return TextEncoder(words.encode_ordinary, special)
