"""Digests of groups that are too large to gather."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Ids that differ only in so many lowest bits are joined before they are sent.
CHUNK_BITS = 12


def joined_ids_sha256(members: DataFrame, keys: Sequence[str], number: str, name: str) -> DataFrame:
    """``keys`` and, as ``name``, the SHA-256 of each group's distinct integers ``number``, ascending and joined by commas.

    A group passes through its task in chunks, so only one chunk is in memory.
    Rows without a number are passed over.
    """
    keys = list(keys)
    chunks = (
        members.where(F.col(number).isNotNull())
        .groupBy(*keys, F.shiftright(number, CHUNK_BITS).alias("chunk"))
        .agg(F.array_join(F.transform(F.sort_array(F.collect_set(number)), lambda i: i.cast("string")), ",").alias("ids"))
        .repartition(*keys)
        .sortWithinPartitions(*keys, "chunk")
        .select(*keys, "ids")
    )
    schema = StructType([*chunks.schema.fields[: len(keys)], StructField(name, StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, digest = None, None
        for batch in batches:
            types, done = [c.type for c in batch.columns], []
            for *key, ids in zip(*[c.to_pylist() for c in batch.columns]):
                if key != group:
                    if digest:
                        done.append((*group, digest.hexdigest()))
                    group, digest = key, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*done), types)], names=schema.names)
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([v], type=t) for v, t in zip((*group, digest.hexdigest()), types)], names=schema.names)

    return chunks.mapInArrow(run, schema)
