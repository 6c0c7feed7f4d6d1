"""Column expressions shared by the operators."""

from pointsift.functions.cells import (
    CELL_RULES,
    cell_index,
    cell_side,
    is_finite,
)
from pointsift.functions.tokens import WORD_SEPARATOR, split_words

__all__ = [
    "CELL_RULES",
    "WORD_SEPARATOR",
    "cell_index",
    "cell_side",
    "is_finite",
    "split_words",
]
