"""DuckDB SQL that states what the named queries return.

Each ``<query>.sql`` file computes the same rows as the query of that name,
by brute force where that is simplest (the neighbour counts are a plain
self-join), over tables registered as views under their own names. Tests
compare the Spark queries with these statements.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Map of query name to its SQL text."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
