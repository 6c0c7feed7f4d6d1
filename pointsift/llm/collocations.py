"""Phrases whose words stand together more often than chance, counted by pairs of ids.

Words are ranked by frequency, so that small numbers stand for common words. A
pair of such numbers is an address: its upper bits name a tile and its lower
bits a cell. Tiles that many pairs fall into are counted by address in dense
arrays, the pairs of all other tiles are sorted and counted. Frequent pairs are
then ranked in turn, and two of them that overlap make the next longer phrase.

Only a bounded number of ranks is handed to the tasks. Rarer words and pairs
go by a checksum, and a bit table of checksums tells which may be frequent.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointsift.llm.batches import quoted, text_or_empty
from pointsift.llm.components import saved

#: A-Z are lowered, tabs become spaces, and whatever ends a piece becomes a full stop.
_LETTERS = bytes(46 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
#: The language of texts that name none.
UNKNOWN = "und"

#: A tile has 2^CELL_BITS by 2^CELL_BITS cells. Checksums and unranked ids carry a bit above all addresses.
CELL_BITS = 10
CELL = (1 << CELL_BITS) - 1
CHECKSUM, UNRANKED = 1 << 61, 1 << 62
#: A task counts pairs in batches of this size. A tile becomes dense with this many pairs in a batch, up to so many tiles.
BATCH, DENSE, MOST_TILES = 1 << 20, 1 << 16, 16
#: Counts travel in stripes of neighbouring codes: whole tiles, and parts of 2^STRIPE_BITS codes where both words are
#: common, which is where the tile's row and column add up to less than COMMON.
STRIPE_BITS, COMMON = 12, 6
#: Entries of a worker's word tables, the size of the table of frequent checksums, and the least number of ids in a stored row.
MOST_WORDS, TABLE_BITS, ROW_IDS = 250_000, 22, 1 << 16


def words_and_stops(text: str) -> list[bytes]:
    """The lowered words of a text, with a full stop wherever a piece ends."""
    return text.encode().translate(_LETTERS).replace(b".", b" . ").split()


@dataclass(frozen=True)
class Ranking:
    """Which codes are frequent: ``codes`` in order with their ``ranks`` from 1, and a bit table of all others."""

    codes: np.ndarray
    ranks: np.ndarray
    others: np.ndarray

    def ids(self, codes: np.ndarray) -> np.ndarray:
        """The rank of each code, the marked code itself if it is none of the ranked but may be frequent, else 0."""
        if not len(self.codes):
            return np.zeros(len(codes), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        found = np.where(self.codes[at] == codes, self.ranks[at], 0)
        if len(self.others):
            slot = codes & ((1 << TABLE_BITS) - 1)
            maybe = (found == 0) & ((self.others[slot >> 6] >> (slot & 63)) & 1 == 1)
            found[maybe] = codes[maybe] | UNRANKED
        return found

    def codes_of(self, ids: np.ndarray) -> np.ndarray:
        """The codes that ``ids`` were made from."""
        by_rank = np.zeros(len(self.codes) + 1, dtype=np.int64)
        by_rank[self.ranks] = self.codes
        return np.where(ids >= UNRANKED, ids ^ UNRANKED, by_rank[np.where(ids >= UNRANKED, 0, ids)])


def rank(frequent: DataFrame, most: int) -> Ranking:
    """The ``most`` most frequent of the rows ``code, n`` by rank, and the others in a table of fixed size."""
    top = frequent.orderBy(F.desc("n"), "code").limit(most).select("code", "n").toArrow()
    codes, counts = (top[c].to_numpy() for c in ("code", "n"))
    others = np.zeros(0, dtype=np.int64)
    if len(codes) == most:
        last = (F.col("n") < int(counts[-1])) | ((F.col("n") == int(counts[-1])) & (F.col("code") > int(codes[-1])))
        slot = F.col("code").bitwiseAND((1 << TABLE_BITS) - 1)
        bit = F.expr("shiftleft(1L, cast(code & 63 AS INT))")
        rest = frequent.where(last).groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
        others = np.zeros(1 << (TABLE_BITS - 6), dtype=np.int64)
        others[rest["at"].to_numpy()] = rest["bits"].to_numpy()
    order = np.argsort(codes)
    return Ranking(codes[order], order + 1, others)


def pair_codes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The address of each pair of ranks, or a checksum if one of them has no rank."""
    codes = ((left >> CELL_BITS) << CELL_BITS | right >> CELL_BITS) << 2 * CELL_BITS | (left & CELL) << CELL_BITS | right & CELL
    far = (left | right) >= 1 << 2 * CELL_BITS
    if far.any():
        mixed = left[far].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ right[far].astype(np.uint64)
        for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
            mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(factor)
        codes[far] = (mixed >> np.uint64(3)).astype(np.int64) | CHECKSUM
    return codes


def _unpaired(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two ranks of an address."""
    tile, cell = codes >> 2 * CELL_BITS, codes & ((1 << 2 * CELL_BITS) - 1)
    return (tile >> CELL_BITS) << CELL_BITS | cell >> CELL_BITS, (tile & CELL) << CELL_BITS | cell & CELL


class PairCounter:
    """Counts neighbouring ids; results come as codes, ids of either side and counts, where a code may come more than once."""

    def __init__(self):
        self.tiles: dict[int, np.ndarray] = {}
        self.near: list[np.ndarray] = []
        self.far: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.size = self.kept = 0

    def add(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Count all neighbours in ``ids``, where 0 separates."""
        for at in range(0, max(len(ids) - 1, 0), BATCH):
            right = ids[at + 1 : at + BATCH + 1]
            left = ids[at : at + len(right)]
            both = np.flatnonzero((left > 0) & (right > 0))
            left, right = left[both], right[both]
            codes = pair_codes(left, right)
            far = codes >= CHECKSUM
            if far.any():
                self.far.append((codes[far], left[far], right[far]))
                codes = codes[~far]
            self.near.append(codes)
            self.size += len(both)
            if self.size >= BATCH:
                yield from self.counted()

    def counted(self) -> Iterator[tuple[np.ndarray, ...]]:
        if self.far:
            codes, left, right = (np.concatenate(x) for x in zip(*self.far))
            found, first, counts = np.unique(codes, return_index=True, return_counts=True)
            yield found, left[first], right[first], counts
        codes = np.concatenate([np.zeros(0, dtype=np.int64), *self.near])
        self.near, self.far, self.size = [], [], 0
        tiles = (codes >> 2 * CELL_BITS).astype(np.int32)
        sizes = np.bincount(tiles, minlength=1)
        for tile in np.argsort(-sizes)[:MOST_TILES].tolist():
            if sizes[tile] >= DENSE and len(self.tiles) < MOST_TILES:
                self.tiles.setdefault(tile, np.zeros(1 << 2 * CELL_BITS, dtype=np.uint32))
        sparse = np.ones(len(codes), dtype=bool)
        for tile, cells in self.tiles.items():
            if tile < len(sizes) and sizes[tile]:
                inside = tiles == tile
                cells += np.bincount(codes[inside] & ((1 << 2 * CELL_BITS) - 1), minlength=len(cells)).astype(np.uint32)
                sparse &= ~inside
        found, counts = np.unique(codes[sparse], return_counts=True)
        yield found, *_unpaired(found), counts
        self.kept += len(codes) - int(sparse.sum())
        if self.kept >= 1 << 30:
            yield from self.emptied()

    def finish(self) -> Iterator[tuple[np.ndarray, ...]]:
        yield from self.counted()
        yield from self.emptied()

    def emptied(self) -> Iterator[tuple[np.ndarray, ...]]:
        """What the dense tiles hold, before a count may outgrow 32 bits."""
        for tile, cells in self.tiles.items():
            at = np.flatnonzero(cells)
            found = at | tile << 2 * CELL_BITS
            yield found, *_unpaired(found), cells[at].astype(np.int64)
        self.tiles, self.kept = {}, 0


def _language(lang: str) -> Column:
    return F.coalesce(F.col(quoted(lang)).cast("string"), F.lit(UNKNOWN))


def _word_counts(texts: DataFrame) -> DataFrame:
    """``lang, word, n`` of every word, and of all words of a language together where ``word`` is null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}

        def rows() -> pa.RecordBatch:
            for lang, seen in counts.items():
                seen.pop(b".", None)
                seen[None] = seen.total()
            columns = [[x for lang, seen in counts.items() for x in [lang] * len(seen)]]
            columns += [[w for seen in counts.values() for w in seen], [n for seen in counts.values() for n in seen.values()]]
            counts.clear()
            words = pa.array(columns[1], pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), words, pa.array(columns[2], pa.int64())], names=["lang", "word", "n"])

        for batch in batches:
            for lang, text in zip(*[c.to_pylist() for c in batch.columns]):
                counts.setdefault(lang, Counter()).update(words_and_stops(text))
                if sum(map(len, counts.values())) > MOST_WORDS:
                    yield rows()
        if counts:
            yield rows()

    return texts.mapInArrow(run, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


class _WordIds(dict):
    """Ids of one language's words, found when a text first has them; as ``Ranking.ids``, for one code at a time."""

    def __init__(self, lang: str, ranks: dict[int, int], others: list[int]):
        super().__init__({b".": 0})
        self.seed, self.ranks, self.others = xxhash.xxh64_intdigest(lang.encode(), 42), ranks, others

    def __missing__(self, word: bytes) -> int:
        code = xxhash.xxh64_intdigest(word, self.seed) & (CHECKSUM - 1) | CHECKSUM
        found = self.ranks.get(code, 0)
        if not found and self.others and self.others[(code & ((1 << TABLE_BITS) - 1)) >> 6] >> (code & 63) & 1:
            found = code | UNRANKED
        self[word] = found
        return found


def _encoded(texts: DataFrame, ranking: Ranking) -> DataFrame:
    """``ids``: the texts as word ids, several texts to a row, with 0 for stops and for words that are not frequent.

    Ids are stored as 32-bit integers where they fit, else (``wide``) as 64-bit ones.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, others = dict(zip(ranking.codes.tolist(), ranking.ranks.tolist())), ranking.others.tolist()
        tables: dict[str, _WordIds] = {}
        parts: list[np.ndarray] = []

        def row() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            parts.clear()
            wide = bool(ids.max() >= UNRANKED)
            return pa.RecordBatch.from_arrays([pa.array([(ids if wide else ids.astype(np.int32)).tobytes()], pa.binary()), pa.array([wide])], names=["ids", "wide"])

        waiting = 0
        for batch in batches:
            for lang, text in zip(*[c.to_pylist() for c in batch.columns]):
                if sum(map(len, tables.values())) > MOST_WORDS:
                    tables.clear()
                if lang not in tables:
                    tables[lang] = _WordIds(lang, ranks, others)
                words, known = words_and_stops(text), tables[lang]
                parts += [np.array([known[w] for w in words], dtype=np.int64), np.zeros(1, dtype=np.int64)]
                waiting += len(words) + 1
                if waiting >= ROW_IDS:
                    waiting = 0
                    yield row()
        if parts:
            yield row()

    return texts.mapInArrow(run, "ids binary, wide boolean")


def _stripes(codes: np.ndarray) -> np.ndarray:
    """The stripe of each code: its first code, without the lowest STRIPE_BITS bits. Stripes are in the order of their codes."""
    tiles = codes >> 2 * CELL_BITS
    rare = (codes < CHECKSUM) & ((tiles >> CELL_BITS) + (tiles & CELL) >= COMMON)
    return np.where(rare, tiles << 2 * CELL_BITS, codes) >> STRIPE_BITS


def _striped(codes: np.ndarray, left: np.ndarray, right: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Sorted codes with their counts, one row per stripe; the ids of either side go along where the codes are checksums."""
    stripes = _stripes(codes)
    starts = np.flatnonzero(np.diff(stripes, prepend=-1))
    ends = pa.array(np.append(starts, len(codes)).astype(np.int32))
    inside = pa.ListArray.from_arrays
    if codes[0] < CHECKSUM:
        left = right = np.zeros(0, dtype=np.int64)
    sides = ends if len(left) else pa.array(np.zeros(len(ends), dtype=np.int32))
    columns = [pa.array(stripes[starts]), *[inside(ends, pa.array(x.astype(np.int32))) for x in (codes - (stripes << STRIPE_BITS), counts)]]
    return pa.RecordBatch.from_arrays([*columns, inside(sides, pa.array(left)), inside(sides, pa.array(right))], names=["stripe", "cells", "n", "left", "right"])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts of at most BATCH cells or one row, as adding up takes many times the memory of the cells."""
    for batch in batches:
        ends, start = np.cumsum(batch.column("cells").value_lengths().to_numpy()), 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            end = max(int(np.searchsorted(ends, before + BATCH, side="right")), start + 1)
            yield batch.slice(start, end - start)
            start = end


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Code, ids of either side and total count of every pair, from stripes in order; one stripe at most is kept between parts."""
    kept = [np.zeros(0, dtype=np.int64)] * 4
    for part in _parts(batches):
        stripes, cells, counts, *sides = part.columns
        sizes = cells.value_lengths().to_numpy()
        codes = (np.repeat(stripes.to_numpy(), sizes) << STRIPE_BITS) + cells.flatten().to_numpy()
        far = codes >= CHECKSUM
        ids = [*_unpaired(codes)]
        for own, given in zip(ids, sides):
            own[far] = given.flatten().to_numpy()
        codes, left, right, counts = (np.concatenate(x) for x in zip(kept, (codes, *ids, counts.flatten().to_numpy().astype(np.int64))))
        order = np.argsort(codes, kind="stable")
        starts = np.flatnonzero(np.diff(codes[order], prepend=-1))
        first = order[starts]
        found = [codes[first], left[first], right[first], np.add.reduceat(counts[order], starts)]
        open_from = np.searchsorted(found[0], int(stripes[-1].as_py()) << STRIPE_BITS)
        yield tuple(x[:open_from] for x in found)
        kept = [x[open_from:] for x in found]
    yield tuple(kept)


def _frequent_pairs(encoded: DataFrame, rankings: Sequence[Ranking], least: int) -> DataFrame:
    """``code, left, right, n`` of the frequent pairs of neighbouring phrases, one word longer than the last of ``rankings``.

    ``left`` and ``right`` are codes of that ranking.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PairCounter()
        for batch in batches:
            for blob, wide in zip(*batch.columns):
                ids = np.frombuffer(blob.as_buffer(), dtype=np.int64 if wide.as_py() else np.int32).astype(np.int64)
                for ranking in rankings[1:]:
                    left, right = ids[:-1], ids[1:]
                    both = np.flatnonzero((left > 0) & (right > 0))
                    ids = np.zeros(len(left), dtype=np.int64)
                    ids[both] = ranking.ids(pair_codes(left[both], right[both]))
                yield from (_striped(*found) for found in counter.add(ids) if len(found[0]))
        yield from (_striped(*found) for found in counter.finish() if len(found[0]))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, left, right, counts in _summed(batches):
            often = counts >= least
            columns = [codes[often], *[rankings[-1].codes_of(ids[often]) for ids in (left, right)], counts[often]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["code", "left", "right", "n"])

    stripes = encoded.mapInArrow(count, "stripe long, cells array<int>, n array<int>, left array<long>, right array<long>")
    return stripes.repartition("stripe").sortWithinPartitions("stripe").mapInArrow(add_up, "code long, left long, right long, n long")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, longest: int = 5, ranked: int = 1 << 18) -> DataFrame:
    """Phrases of 2 to ``longest`` words that occur at least ``least`` times in a language, with how far that exceeds chance.

    Returns ``lang``, ``phrase`` (words joined by spaces), ``n_phrase``,
    ``n_words`` (all words of the language), ``score``, and the counts
    ``n_left`` and ``n_right`` of the two parts that explain the phrase best:
    the score is ``1000 * n_phrase * n_words / (n_left * n_right)``, rounded
    down, for the cut where it is lowest. Phrases that only occur inside one
    longer phrase are left out.

    Words stand between spaces and tabs, A-Z count as a-z, and no phrase spans
    ``. , ; : ! ?`` or a line end. Null texts are empty; a null language is
    ``und``. Repeated rows count each time. ``ranked`` (up to 2^20) only
    bounds memory, not the result.
    """
    if least < 1 or longest < 2 or not 1 <= ranked < 1 << 2 * CELL_BITS:
        raise ValueError("least must be 1 or more, longest 2 or more, and ranked between 1 and 2^20 - 1")
    texts = docs.select(_language(lang).alias("lang"), text_or_empty(text).alias("text"))
    words = saved(_word_counts(texts).where(F.col("word").isNull() | (F.col("n") >= least)))
    totals = words.where("word IS NULL").select("lang", F.col("n").alias("n_words"))
    code = F.xxhash64("lang", "word").bitwiseAND(CHECKSUM - 1).bitwiseOR(CHECKSUM)
    known = saved(words.where("word IS NOT NULL").select(code.alias("code"), "lang", F.col("word").alias("phrase"), "n", *[F.array("n").alias(c) for c in ("heads", "tails")]))
    rankings = [rank(known, ranked)]
    encoded = saved(_encoded(texts, rankings[0]))
    levels = []
    for length in range(2, longest + 1):
        pairs = saved(_frequent_pairs(encoded, rankings, least))
        if levels:
            within = pairs.select(F.col("left").alias("code"), "n").union(pairs.select(F.col("right").alias("code"), "n")).distinct()
            levels[-1] = levels[-1].join(within, ["code", "n"], "left_anti")
        side = lambda name, *columns: known.select(F.col("code").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in columns])
        joined = pairs.join(side("left", "lang", "phrase", "heads"), "left").join(side("right", "phrase", "tails"), "right")
        known = saved(
            joined.select(
                "code",
                F.col("left_lang").alias("lang"),
                F.concat_ws(" ", "left_phrase", F.substring_index("right_phrase", " ", -1)).alias("phrase"),
                "n",
                F.concat("left_heads", F.array("n")).alias("heads"),
                F.concat("right_tails", F.array("n")).alias("tails"),
            )
        )
        levels.append(known)
        if length < longest:
            rankings.append(rank(known, ranked))
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.unionByName(level)
    wide = lambda c: c.cast("decimal(19,0)")

    def cut(left: Column, i: Column) -> Column:
        right = F.col("tails")[F.size("tails") - 2 - i]
        score = F.call_function("div", wide(F.col("n")) * 1000 * wide(F.col("n_words")), wide(left) * wide(right))
        return F.struct(score.alias("score"), i.alias("at"), left.alias("n_left"), right.alias("n_right"))

    cuts = F.transform(F.slice("heads", F.lit(1), F.size("heads") - 1), cut)
    scored = phrases.join(totals, "lang").withColumn("cut", F.array_min(cuts))
    return scored.select("lang", "phrase", F.col("n").alias("n_phrase"), "cut.n_left", "cut.n_right", "n_words", "cut.score")
