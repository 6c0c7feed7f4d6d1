"""Places and running totals within a key's ordered rows, where one key may hold a large share of all rows.

Rows are sorted over all tasks and cut into blocks. A total over a key's
earlier rows is the total of its earlier blocks and of the rows before it in
its own block, so no task needs all rows of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointsift.llm.components import saved


def sorted_blocks(rows: DataFrame, ranges: Sequence[Column], order: Sequence[Column], keep: Sequence[Column | str]) -> DataFrame:
    """The columns ``keep`` of all rows, with ``place``, which grows in sort order, and the ``block`` a row lies in.

    ``ranges`` are short sort keys that deal the rows out; ``order`` refines
    them. Rows that are equal in ``ranges`` share a block.
    """
    placed = rows.repartitionByRange(*ranges).sortWithinPartitions(*order).select(*keep, F.monotonically_increasing_id().alias("place"))
    return saved(placed).withColumn("block", F.shiftright("place", 33))


def running_totals(blocks: DataFrame, key: str, combine: str, totals: dict[str, Column]) -> DataFrame:
    """Add each total over the rows of the same ``key`` up to and including this one.

    ``combine`` names an aggregate of Spark that may be applied to its own
    results in any order: ``sum`` or ``bit_xor``.
    """
    named = blocks.withColumns(totals)
    over = lambda name, window: F.expr(f"{combine}({name})").over(window)
    earlier = Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = named.groupBy(key, "block").agg(*[F.expr(f"{combine}({n})").alias(n) for n in totals])
    before = whole.select(key, "block", *[F.coalesce(over(n, earlier), F.lit(0)).alias(f"{n}_before") for n in totals])
    here = Window.partitionBy(key, "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    join = (lambda a, b: a.bitwiseXOR(b)) if combine == "bit_xor" else (lambda a, b: a + b)
    local = named.withColumns({n: over(n, here) for n in totals}).join(before, [key, "block"])
    return local.withColumns({n: join(F.col(n), F.col(f"{n}_before")) for n in totals}).drop(*[f"{n}_before" for n in totals])
