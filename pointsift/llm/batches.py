"""Running a Python function over the texts of a DataFrame, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def quoted(name: str) -> str:
    """A column name that Spark takes literally, dots and backticks included."""
    return "`" + name.replace("`", "``") + "`"


def unused_name(taken: Sequence[str], wanted: str) -> str:
    """``wanted``, lengthened until no column of ``taken`` has it in any case."""
    lower = {c.lower() for c in taken}
    while wanted.lower() in lower:
        wanted += "_"
    return wanted


def annotate(
    df: DataFrame,
    inputs: Sequence[str],
    fields: Sequence[StructField],
    start: Callable[[], Callable[..., Sequence]],
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``fields`` computed from the columns ``inputs``.

    ``start`` runs once per task and returns the function that gets one list
    per input column and returns one list or array per field. ``carry`` names
    the columns to keep (default: all); a kept column that bears the name of
    a new field is replaced by it. No row moves between tasks.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if carry is None else carry) if c.lower() not in new]
    extra = [c for c in dict.fromkeys(inputs) if c not in kept]
    names = {c: unused_name(kept, f"in_{i}_") for i, c in enumerate(extra)}
    source = df.select(*[df[quoted(c)] for c in kept], *[df[quoted(c)].alias(a) for c, a in names.items()])
    places = [[*kept, *extra].index(c) for c in inputs]
    schema = StructType([source.schema[i] for i in range(len(kept))] + list(fields))
    names, width = [f.name for f in schema], len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in fields]
        function = start()
        for batch in batches:
            if not batch.num_rows:
                continue
            found = function(*[batch.column(i).to_pylist() for i in places])
            arrays = [pa.array(x, type=t) for x, t in zip(found, types)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], *arrays], names=names)

    return source.mapInArrow(run, schema)


def text_or_empty(column: str):
    """The column as text, null read as the empty text."""
    return F.coalesce(F.col(quoted(column)).cast("string"), F.lit(""))
