"""Tokenisation of one-document-per-row text.

Words are the pieces between separators. The separators are a single space
and the line breaks ``\\r\\n``, ``\\r`` and ``\\n`` (``\\r\\n`` counts once), so a
row that holds line breaks still yields the words a line-by-line reader would
see. Every piece is a word, including the empty string produced by an empty
text or by doubled, leading or trailing separators. Case, punctuation, tabs
and Unicode forms are kept, so words compare as exact code-point sequences.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expression for the separators; the two-character CRLF
# alternative comes first so that it is consumed as one separator.
WORD_SEPARATOR = "\\r\\n|[ \\r\\n]"


def split_words(text: Column | str) -> Column:
    """Array of the words of ``text``; null for a null text."""
    c = F.col(text) if isinstance(text, str) else text
    return F.split(c, WORD_SEPARATOR, -1)
