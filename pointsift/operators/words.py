"""Word statistics over one-document-per-row text.

Documents are rows with a ``doc_id`` and a ``text``; words come from
:func:`pointsift.functions.tokens.split_words`. Counting is a generate
(``explode``) followed by hash aggregation, whose partial step combines counts
inside every task before the shuffle -- a frequent word costs one row per
task, not one per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsift.functions.tokens import split_words


def words(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """One row per word occurrence: ``keep..., word``. Null texts yield nothing."""
    return docs.select(*keep, F.explode(split_words(text)).alias("word"))


def term_frequencies(docs: DataFrame) -> DataFrame:
    """``doc_id, word, tf``: occurrences of each word within each document."""
    return words(docs).groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("tf"))


def word_count(docs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``keys..., word, n``: corpus-wide occurrences, in one shuffle.

    The partial aggregate sums each word within every input partition and the
    final aggregate sums across partitions, which is the partition-then-merge
    strategy without a second shuffle.
    """
    return (
        words(docs, keep=keys)
        .groupBy(*keys, "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def word_count_salted(docs: DataFrame, buckets: int) -> DataFrame:
    """``word, n`` in two rounds: within ``buckets`` hash buckets, then across.

    The bucket is a hash of ``(doc_id, word)``, so a frequent word is spread
    over all buckets in the first round and a task retry sees the same
    buckets. The result equals :func:`word_count`.
    """
    if buckets < 1:
        raise ValueError(f"buckets must be at least 1, got {buckets!r}")
    occurrences = words(docs).withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id", "word"), F.lit(buckets))
    )
    partial = occurrences.groupBy("bucket", "word").agg(F.count(F.lit(1)).alias("n"))
    return partial.groupBy("word").agg(F.sum("n").cast("long").alias("n"))


def word_count_by_partition(docs: DataFrame) -> DataFrame:
    """``word, n`` summed within each input partition, then across partitions.

    This is exactly the plan Spark builds for :func:`word_count`: the partial
    ``HashAggregate`` sums every word inside each input partition, one shuffle
    moves the per-partition sums, and the final aggregate adds them up. Tagging
    rows with their partition id and grouping twice would add a second shuffle
    for the same answer, so the strategy is expressed by the plan itself.
    """
    return word_count(docs)


def vocabulary_stats(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``keys..., n_distinct_words, avg_word_length`` over distinct words.

    The mean is unweighted by frequency, in code points, and null when there
    are no words.
    """
    aggs = [
        F.count(F.lit(1)).alias("n_distinct_words"),
        (F.sum(F.length("word")) / F.count(F.lit(1))).cast("double").alias("avg_word_length"),
    ]
    if keys:
        return counts.groupBy(*keys).agg(*aggs)
    return counts.agg(*aggs)


def corpus_report(docs: DataFrame) -> DataFrame:
    """One row ``n_documents, n_distinct_words, avg_word_length``."""
    return docs.agg(F.count(F.lit(1)).alias("n_documents")).crossJoin(vocabulary_stats(word_count(docs)))


def words_per_document(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_distinct`` computed row by row, without a shuffle."""
    parts = split_words("text")
    return docs.select(
        "doc_id",
        F.when(F.col("text").isNull(), 0).otherwise(F.size(parts)).cast("long").alias("n_words"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(F.array_distinct(parts))).cast("long").alias("n_distinct"),
    )


def document_frequency(docs: DataFrame) -> DataFrame:
    """``word, n_docs``: documents containing each word at least once.

    Words are made distinct within each row before exploding, so one shuffle
    of partially counted words suffices.
    """
    return (
        docs.select(F.explode(F.array_distinct(split_words("text"))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_docs"))
    )


def word_length_histogram(counts: DataFrame) -> DataFrame:
    """``length, n_words``: distinct words per code-point length."""
    return counts.groupBy(F.length("word").cast("int").alias("length")).agg(
        F.count(F.lit(1)).alias("n_words")
    )


def top_words(counts: DataFrame, k: int) -> DataFrame:
    """``rank, word, n``: the ``k`` most frequent words, ties by word."""
    from pointsift.operators.grid import ranked

    return ranked(counts, [F.col("n").desc(), F.col("word").asc()], k).select("rank", "word", "n")


def duplicate_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, first_doc_id, n_copies`` for every document whose text repeats.

    Texts are compared by length and 256-bit digest, so no text is shuffled.
    Copies are counted before they are sent, however many a text has.
    """
    keyed = docs.filter(F.col("text").isNotNull()).select(
        "doc_id", F.sha2(F.col("text"), 256).alias("digest"), F.octet_length("text").alias("size")
    )
    groups = keyed.groupBy("digest", "size").agg(
        F.min("doc_id").alias("first_doc_id"), F.count(F.lit(1)).alias("n_copies")
    ).filter(F.col("n_copies") > 1)
    return keyed.join(groups, ["digest", "size"]).select("doc_id", "first_doc_id", "n_copies")


def heavy_hitters(docs: DataFrame, share: float, buckets: int = 64) -> DataFrame:
    """``word, n_est`` for every word making up at least ``share`` of all words.

    Counts are exact: a salted two-round count keeps every task's memory
    bounded even for the dominant words, and the threshold is applied to the
    exact total.
    """
    counts = word_count_salted(docs, buckets)
    total = counts.agg(F.sum("n").alias("total"))
    return (
        counts.crossJoin(total)
        .filter(F.col("n") >= F.lit(share) * F.col("total"))
        .select("word", F.col("n").alias("n_est"))
    )


def approx_distinct_words(docs: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """``n_distinct_est``: HyperLogLog++ estimate of the vocabulary size."""
    return words(docs, keep=()).agg(
        F.approx_count_distinct("word", rsd=relative_error).cast("double").alias("n_distinct_est")
    )


def keywords(frequencies: DataFrame, n_docs: int, k: int) -> DataFrame:
    """``doc_id, rank, word, tf, score``: per document, the ``k`` words frequent in it and rare elsewhere.

    ``frequencies`` has one row per document and word; ``n_docs`` is the size of the corpus.
    """
    from pointsift.operators.grid import ranked

    spread = frequencies.groupBy("word").agg(F.count(F.lit(1)).alias("n_docs"))
    score = F.round(F.col("tf") * F.log(F.lit(float(n_docs)) / F.col("n_docs")), 6)
    scored = frequencies.join(spread, "word").select("doc_id", "word", "tf", score.alias("score"))
    top = ranked(scored, [F.col("score").desc(), F.col("word").asc()], k, keys=("doc_id",))
    return top.select("doc_id", "rank", "word", "tf", "score")
