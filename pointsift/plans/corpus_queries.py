"""Named word-statistics queries over the ``doc_lines`` table.

Each row of ``doc_lines`` is one document (even when its text holds line
breaks); null texts are documents without words. Each function takes a
session and the folder holding ``doc_lines.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsift.operators import words as w
from pointsift.session import table_path
from pointsift.sources.documents import read_doc_table

SALT_BUCKETS = 8
TOP_K = 10
HEAVY_SHARE = 0.001


def _docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_doc_table(spark, table_path(base_dir, "doc_lines"))


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """``doc_id, file_name, line_no, text`` for every row, unchanged."""
    return _docs(spark, base_dir)


def term_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """``doc_id, word, tf``."""
    return w.term_frequencies(_docs(spark, base_dir))


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """``word, n`` in one round."""
    return w.word_count(_docs(spark, base_dir))


def word_count_salted(spark: SparkSession, base_dir: str) -> DataFrame:
    """``word, n`` in two rounds through 8 hash buckets."""
    return w.word_count_salted(_docs(spark, base_dir), SALT_BUCKETS)


def word_count_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    """``word, n`` summed per input partition, then across partitions."""
    return w.word_count_by_partition(_docs(spark, base_dir))


def distinct_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row ``n_distinct_words``."""
    return w.vocabulary_stats(w.word_count(_docs(spark, base_dir))).select("n_distinct_words")


def average_word_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row ``avg_word_length`` over distinct words."""
    return w.vocabulary_stats(w.word_count(_docs(spark, base_dir))).select("avg_word_length")


def corpus_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row ``n_documents, n_distinct_words, avg_word_length``."""
    return w.corpus_report(_docs(spark, base_dir))


def corpus_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per text file: ``file_name, n_documents, n_distinct_words, avg_word_length``."""
    docs = _docs(spark, base_dir)
    n_docs = docs.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_documents"))
    vocab = w.vocabulary_stats(w.word_count(docs, keys=("file_name",)), keys=("file_name",))
    return n_docs.join(vocab, "file_name", "left").select(
        "file_name",
        "n_documents",
        F.coalesce("n_distinct_words", F.lit(0)).cast("long").alias("n_distinct_words"),
        "avg_word_length",
    )


def words_per_document(spark: SparkSession, base_dir: str) -> DataFrame:
    """``doc_id, n_words, n_distinct``."""
    return w.words_per_document(_docs(spark, base_dir))


def top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """``rank, word, n`` of the 10 most frequent words."""
    return w.top_words(w.word_count(_docs(spark, base_dir)), TOP_K)


def document_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """``word, n_docs``."""
    return w.document_frequency(_docs(spark, base_dir))


def word_length_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """``length, n_words`` over distinct words."""
    return w.word_length_histogram(w.word_count(_docs(spark, base_dir)))


def duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """``doc_id, first_doc_id, n_copies`` for documents whose text repeats."""
    return w.duplicate_documents(_docs(spark, base_dir))


def approx_distinct_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row ``n_distinct_est`` within about 1% (one standard error)."""
    return w.approx_distinct_words(_docs(spark, base_dir))


def approx_word_heavy_hitters(spark: SparkSession, base_dir: str) -> DataFrame:
    """``word, n_est`` for words with at least 0.1% of all occurrences."""
    return w.heavy_hitters(_docs(spark, base_dir), HEAVY_SHARE)


def document_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """``doc_id, rank, word, tf, score``: the 10 words that set each document apart.

    A word scores by its occurrences in the document times the logarithm of
    all documents over those that contain it; ties go to the smaller word.
    """
    docs = _docs(spark, base_dir)
    return w.keywords(w.term_frequencies(docs), docs.count(), 10)
