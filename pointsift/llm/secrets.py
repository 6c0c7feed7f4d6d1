"""Secrets in texts, told apart by how widely each value is copied.

Patterns propose candidates. A value that many owners have is an example
from some manual; one that a single owner has looks like a live credential.
That takes counts over the whole corpus: candidates are reduced to digests,
and the distinct repositories and owners of each digest are counted.

Everything here is a DataFrame expression, so texts never leave the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointsift.llm.batches import quoted, text_or_empty, unused_name
from pointsift.llm.components import saved


@dataclass(frozen=True)
class Pattern:
    """A kind of secret. Matches are leftmost and do not overlap; those whose value is too short are dropped.

    ``gate`` is text that every match contains; without it the pattern is not tried.
    """

    kind: str
    regex: str
    value_group: int = 0
    least: int = 1
    gate: str | None = None


#: Assignments of a secret to a name, cloud access keys and long runs of hex digits. Runs of
#: one character class are maximal, so a minimum inside the expression drops the same matches.
PATTERNS = (
    Pattern("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Pattern("access", r"AKIA[A-Z0-9]{16,}", gate="AKIA"),
    Pattern("hex", r"[0-9a-f]{24,}"),
)

#: Secrets that their form gives away, without a name before them: private keys (also cut off before their end),
#: GitHub tokens, signed or encrypted web tokens, and passwords in connection URLs.
FORMS = (
    Pattern(
        "private_key",
        r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
        r"(?:[^-]*+(?:-[^-]++){0,9}+-----END [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----|(?:(?:\s|\\[nr])*+[A-Za-z0-9+/=]{30,}+)++(?:(?:\s|\\[nr])++[A-Za-z0-9+/]++={1,2})?)",
        gate="PRIVATE KEY",
    ),
    Pattern("github", r"gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,}"),
    Pattern("jwt", r"eyJ[A-Za-z0-9_-]{8,}+(?:\.[A-Za-z0-9_-]*+){2,4}", gate="eyJ"),
    Pattern("url", r"""[A-Za-z][A-Za-z0-9+.-]{1,20}://[^\s/:@?"'<>]*+:([^\s/?"'<>]+)@""", 1, gate="://"),
)


def _matches(text: Column, pattern: Pattern) -> Column:
    found = F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(0))
    none = F.array().cast("array<string>")
    return F.when(F.contains(text, F.lit(pattern.gate)), found).otherwise(none) if pattern.gate else found


def _hits(text: Column, found: Column, pattern: Pattern, order: int) -> Column:
    """Every match with its length and that of the text before it, back to the match before, in code points and in bytes."""
    parts = F.when(F.size(found) > 0, F.split(text, pattern.regex, -1)).otherwise(F.array().cast("array<string>"))
    gaps = F.slice(parts, F.lit(1), F.size(found))
    value = lambda hit: F.regexp_extract(hit, pattern.regex, pattern.value_group) if pattern.value_group else hit
    hit = lambda pair, nth: F.struct(
        F.lit(order).alias("kind_order"),
        nth.alias("nth"),
        F.length(pair["gap"]).alias("gap"),
        F.length(pair["hit"]).alias("length"),
        F.octet_length(pair["gap"]).alias("gap_bytes"),
        F.octet_length(pair["hit"]).alias("bytes"),
        (F.length(value(pair["hit"])) >= pattern.least).alias("long_enough"),
        F.xxhash64(value(pair["hit"])).alias("digest"),
        F.crc32(value(pair["hit"])).alias("check"),
    )
    return F.transform(F.arrays_zip(gaps.alias("gap"), found.alias("hit")), hit)


def find_secrets(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    owner: str = "source",
    repository: str = "doc_id",
    patterns: tuple[Pattern, ...] = PATTERNS + FORMS,
    example_owners: int = 3,
    example_repositories: int = 4,
) -> DataFrame:
    """``key`` and ``secrets`` of every row, in order of start and pattern.

    A secret has ``start``, ``end`` (code points, end exclusive), the same
    places in UTF-8 as ``byte_start`` and ``byte_end``, ``kind``, ``owners``,
    ``repositories`` and ``live``, which is false if the same value has at
    least ``example_owners`` owners and ``example_repositories`` repositories.
    Copies of one text count once. Rows without secrets have
    an empty array; null texts count as empty. Rows without an owner or a
    repository share one of that kind. Repeated rows each get their result.

    Texts are read once. What is shuffled is one short row per candidate;
    copies of a value are counted before they are sent.
    """
    narrow = docs.select(
        docs[quoted(key)].alias("id"),
        docs[quoted(owner)].cast("string").alias("owner"),
        docs[quoted(repository)].cast("string").alias("repository"),
        text_or_empty(text).alias("text"),
    )
    hits = narrow.select("*", *[_matches(F.col("text"), p).alias(f"hits_{i}") for i, p in enumerate(patterns)])
    found = F.concat(*[_hits(F.col("text"), F.col(f"hits_{i}"), p, i) for i, p in enumerate(patterns)])
    copy = F.xxhash64("text").alias("copy")
    found = saved(hits.select(F.monotonically_increasing_id().alias("row"), "id", "owner", "repository", copy, found.alias("hits")))
    each = found.select("row", "owner", "repository", "copy", F.explode("hits").alias("h")).select("row", "owner", "repository", "copy", "h.*")
    # A match ends where all gaps and matches of its kind up to it end.
    so_far = Window.partitionBy("row", "kind_order").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    end, byte_end = F.sum(F.col("gap") + F.col("length")).over(so_far), F.sum(F.col("gap_bytes") + F.col("bytes")).over(so_far)
    placed = each.withColumns({"end": end.cast("int"), "byte_end": byte_end.cast("int")}).where("long_enough")
    placed = placed.withColumns({"start": F.col("end") - F.col("length"), "byte_start": F.col("byte_end") - F.col("bytes")})
    # Copies of a text show its first owner's habits only.
    texts = each.where("long_enough").groupBy("digest", "check", "copy").agg(F.min(F.struct("owner", "repository")).alias("first"))
    spread = (
        texts.groupBy("digest", "check", "first.owner", "first.repository")
        .agg(F.lit(1).alias("one"))
        .groupBy("digest", "check", "owner")
        .agg(F.count("*").alias("repositories"))
        .groupBy("digest", "check")
        .agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    judged = placed.join(spread, ["digest", "check"])
    kind = F.array(*[F.lit(p.kind) for p in patterns])[F.col("kind_order")].alias("kind")
    live = ((F.col("owners") < example_owners) | (F.col("repositories") < example_repositories)).alias("live")
    secret = F.struct("start", "kind_order", "end", kind, "owners", "repositories", live, "byte_start", "byte_end")
    by_row = judged.groupBy("row").agg(F.sort_array(F.collect_list(secret)).alias("secrets"))
    result = found.select("row", "id").join(by_row, "row", "left")
    empty = F.array().cast(by_row.schema["secrets"].dataType)
    return result.select(F.col("id").alias(key), F.coalesce("secrets", empty).alias("secrets"))


def mask_live_secrets(docs: DataFrame, secrets: DataFrame, text: str = "text", key: str = "doc_id", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every live secret of ``find_secrets`` replaced by ``mask``; all rows and columns stay.

    Overlapping secrets get one mask. Rows without a key are left as they are.
    """
    name = unused_name(docs.columns, "kept_parts")
    live = secrets.select(F.col(quoted(key)).alias("key"), F.filter("secrets", lambda s: s["live"]).alias("live"))
    live = live.where((F.size("live") > 0) & F.col("key").isNotNull()).dropDuplicates(["key"]).select("key", F.explode("live").alias("s"))
    # What is kept before a secret begins where all secrets before it have ended.
    earlier = Window.partitionBy("key").orderBy("s.byte_start", "s.byte_end", "s.kind_order").rowsBetween(Window.unboundedPreceding, -1)
    parts = live.select("key", F.coalesce(F.max("s.byte_end").over(earlier), F.lit(0)).alias("begin"), F.col("s.byte_start").alias("end"), F.col("s.byte_end").alias("last"))
    before = F.collect_list(F.when(F.col("begin") <= F.col("end"), F.struct("begin", "end")))
    cuts = parts.groupBy(F.col("key").alias(f"{name}_key")).agg(F.sort_array(before).alias(name), F.max("last").alias(f"{name}_end"))
    whole = F.col(quoted(text)).cast("string")
    # Bytes are cut at a place, while characters would be counted from the start each time.
    part = lambda begin, length: F.substring(whole.cast("binary"), begin + 1, length).cast("string")
    kept = F.transform(name, lambda p: part(p["begin"], p["end"] - p["begin"]))
    tail = part(F.col(f"{name}_end"), F.octet_length(whole))
    masked = F.concat(F.array_join(kept, mask), F.lit(mask), tail)
    joined = docs.join(cuts, docs[quoted(key)] == cuts[f"{name}_key"], "left")
    return joined.select(
        *[F.when(F.col(name).isNull(), whole).otherwise(masked).alias(c) if c == text else F.col(quoted(c)) for c in docs.columns]
    )
