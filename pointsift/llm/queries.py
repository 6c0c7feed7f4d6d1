"""The operators applied to whole tables of a data folder; each query takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointsift.llm import (
    bpe,
    collocations,
    digests,
    language,
    licenses,
    nearest,
    packing,
    pattern_packing,
    prefix_trie,
    quality,
    rules,
    secrets,
    sharding,
    simhash,
)
from pointsift.session import table_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def vocabulary_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(key: str, folds: int) -> Column:
    """A fixed fold of each row, from the checksum of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of at most 1,024 tokens; one row per piece."""
    limits = packing.Limits(tokens=1024, segments=1024)
    return packing.pack(table(spark, folder, "documents"), vocabulary_file(), limits=limits, with_ids=False)


def pack_whole_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into as few sequences of at most 1,024 tokens as possible, cut only where they are longer; one row per piece."""
    return pattern_packing.pack_patterns(table(spark, folder, "documents"), vocabulary_file(), with_ids=False)


def quality_model(spark: SparkSession, folder: str) -> quality.Trees:
    """Trees trained on the labelled documents outside the held-out fold."""
    return quality.train(table(spark, folder, "documents"), table(spark, folder, "labels"), _fold("doc_id", 5) != 0)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document; a fifth of the ids is held out from training."""
    docs = table(spark, folder, "documents")
    scored = quality.score_quality(docs, quality_model(spark, folder), carry=["doc_id"])
    return scored.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 24 shards whose row counts differ by at most one."""
    docs = table(spark, folder, "documents")
    text = F.coalesce(F.col("text"), F.lit(""))
    short = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.assign_shards(short, "doc_id", 24, ties=[F.col("size"), F.col("text_crc32")])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    return nearest.nearest_neighbors(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document, and which of them look live; ``base_sha256`` and the ``n_`` columns cover named secrets, access keys and hex digits."""
    found = secrets.find_secrets(table(spark, folder, "documents"))
    count = lambda keep: F.size(F.filter("secrets", keep)).cast("long")
    of_kind = lambda kind: count(lambda s: s["kind"] == kind)
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("secrets", lambda s: s["kind"].isin([p.kind for p in secrets.PATTERNS]))
    return found.select(
        "doc_id",
        *[of_kind(p.kind).alias(f"n_{p.kind}") for p in secrets.PATTERNS],
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"),
        joined(F.filter("secrets", lambda s: s["live"])).alias("live_spans"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names."""
    found = licenses.scan_licenses(table(spark, folder, "documents"), carry=["doc_id"])
    phrases = F.filter("detections", lambda d: d["priority"] == licenses.PHRASE_PRIORITY)
    accepted = F.filter("detections", lambda d: d["accepted"])
    places = F.transform(phrases, lambda d: d["first_word"])
    labels = lambda spans: F.array_distinct(F.transform(spans, lambda d: d["label"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        F.array_join(F.array_sort(labels(phrases)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(labels(phrases), labels(accepted))), ",").alias("labels"),
        (F.coalesce(F.array_max(F.transform(accepted, lambda d: d["priority"])), F.lit(0)) / licenses.TOP_PRIORITY).alias("score"),
    )


def language_model(spark: SparkSession, folder: str) -> language.LanguageModel:
    """A model trained on the documents outside the held-out fold."""
    return language.train(table(spark, folder, "documents"), _fold("doc_id", 4) != 2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of the ids is held out from training."""
    found = language.identify(table(spark, folder, "documents"), language_model(spark, folder), carry=["doc_id"])
    return found.select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "rejected")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    return bpe.encode_and_decode(table(spark, folder, "documents"), vocabulary_file(), carry=["doc_id"], digests=True)


def filter_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with the measures that explain it."""
    docs = table(spark, folder, "documents")
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = rules.apply_rules(docs, rules.cascade_order(docs), measures=measures, carry=["doc_id"])
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", *measures, base.alias("base_failed"), "kept", "rejected_by")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together furthest beyond chance."""
    found = collocations.collocations(table(spark, folder, "documents"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n_phrase"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= 2000)
    names = {"n_phrase": "a", "n_left": "l", "n_right": "r", "n_words": "n"}
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", *[F.col(c).alias(a) for c, a in names.items()], "score")


def trie_of_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct opening of the conversations, with what its subtree shares and a digest of those that end there."""
    trie = prefix_trie.prefix_trie(turns, conversations)
    ended = digests.joined_ids_sha256(trie.ends, ["node", "depth"], "conversation", "ends_sha256").withColumnRenamed("node", "conversation")
    return trie.nodes.join(ended, ["conversation", "depth"], "left").select(
        F.col("conversation").alias("conv_id"),
        "depth",
        F.col("parent").alias("parent_conv_id"),
        F.col("members").alias("n_convs"),
        F.col("children").alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        F.col("shared_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
