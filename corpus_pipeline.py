"""Turning raw documents into packed training sequences.

Every stage takes the session, what the stage before it kept, and the folder
of tables, from which classifiers are trained. All stages but the last return
the columns of the documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsift.llm import language, packing, quality, queries, secrets, simhash
from pointsift.llm.batches import unused_name
from pointsift.llm.components import saved
from pointsift.session import run_folder

#: A document goes if its chance of being good is below this.
LEAST_QUALITY = 0.3


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number of their own for each row, as ids may repeat or be missing, and that column's name."""
    name = unused_name(docs.columns, "row_number")
    return saved(docs.withColumn(name, F.monotonically_increasing_id())), name


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognised; null texts and texts without letters go."""
    names = tuple(unused_name(docs.columns, n) for n in ("language_found", "language_chance", "language_rejected"))
    found = language.identify(docs, queries.language_model(spark, folder), names=names)
    return found.where(~F.col(names[2])).select(docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    name = unused_name(docs.columns, "quality_score")
    found = quality.score_quality(docs, queries.quality_model(spark, folder), column=name)
    return found.where(F.col(name) >= LEAST_QUALITY).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near copies, one with the smallest id; rows that only share an id are no copies."""
    rows, number = numbered(docs)
    groups = simhash.near_duplicates(rows, key=number).select(number, "component_id")
    ids = rows.select(number, F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", number).alias("place"))
    first = groups.join(ids, number).groupBy("component_id").agg(F.min("place")[number].alias(number))
    copies = groups.select(number).join(first.select(number), number, "left_anti")
    return rows.join(copies, number, "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials that look live masked in their texts."""
    rows, number = numbered(docs)
    return secrets.mask_live_secrets(rows, secrets.find_secrets(rows, key=number), key=number).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of the training sequences, with their token ids."""
    return packing.pack(docs, queries.vocabulary_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("quality", keep_good_texts),
    ("near_duplicates", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is stored before the next stage reads it."""
    docs = queries.table(spark, folder, "documents")
    target = run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
