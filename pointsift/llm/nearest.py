"""Nearest neighbours by inner product, with an adaptive scan of the dimensions.

Vectors are dealt to lists by their nearest centroid, and a query looks into
the lists nearest to it. There, vectors are compared block by block of
dimensions after a random rotation, which spreads every difference evenly over
all dimensions. The distance over the first blocks therefore estimates the
whole distance, and a candidate is abandoned as soon as a test on the estimate
says that it lies beyond the best found so far. Survivors are ranked by their
exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointsift.llm.batches import quoted
from pointsift.llm.components import saved


@dataclass(frozen=True)
class Index:
    """What all tasks need to know: its size depends on the sample alone."""

    centroids: np.ndarray
    rotation: np.ndarray
    longest: float
    probes: int
    sample: np.ndarray
    homes: np.ndarray

    def lift(self, x: np.ndarray) -> np.ndarray:
        """Add the coordinate that gives all vectors one length, so that the largest inner product is the least distance."""
        rest = np.sqrt(np.maximum(self.longest**2 - np.einsum("ij,ij->i", x, x), 0))
        return np.concatenate([x, rest[:, None]], axis=1)


def fit_index(sample: np.ndarray, longest: float, lists: int, neighbors: int, recall: float = 0.97, rounds: int = 12, seed: int = 3) -> Index:
    """Find centroids for ``lists`` lists, and the number of lists that a query must visit.

    That number is the least with which queries drawn from the sample find
    the share ``recall`` of their true neighbours within the sample, and with
    which any lists visited hold several times ``neighbors`` rows.
    """
    rng = np.random.default_rng(seed)
    dims = sample.shape[1]
    rotation = np.linalg.qr(rng.normal(size=(dims + 1, dims + 1)))[0]
    index = Index(np.zeros((0, dims + 1)), rotation, longest, lists, sample, np.zeros(0, int))
    lifted = index.lift(sample)
    centroids = lifted[rng.permutation(len(lifted))[:lists]].copy()
    nearest = lambda x: (x @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)
    for _ in range(rounds):
        home = nearest(lifted)
        sums = np.zeros_like(centroids)
        np.add.at(sums, home, lifted)
        sizes = np.bincount(home, minlength=len(centroids))
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    home = nearest(lifted)
    asked = rng.permutation(len(sample))[:300]
    products = sample[asked] @ sample.T
    products[np.arange(len(asked)), asked] = -np.inf
    count = min(neighbors, len(sample) - 1)
    probes = len(centroids)
    if count > 0:
        best = np.argpartition(-products, count - 1, axis=1)[:, :count]
        ranks = np.argsort(np.argsort(-_affinity(sample[asked], centroids), axis=1), axis=1)
        needed = np.take_along_axis(ranks, home[best], axis=1)
        probes = 1 + int(np.quantile(needed, recall, method="higher"))
    smallest = np.cumsum(np.sort(np.bincount(home, minlength=len(centroids))))
    enough = 1 + int(np.searchsorted(smallest, min(4 * neighbors, len(sample))))
    return Index(centroids, rotation, longest, min(len(centroids), max(probes, enough)), sample, home)


def _affinity(queries: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Larger for nearer centroids; a query's own added coordinate is zero."""
    return queries @ centroids[:, :-1].T - (centroids**2).sum(axis=1) / 2


def scan(
    queries: np.ndarray, bounds: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
    index: Index, neighbors: int, block: int = 16, doubt: float = 2.5, at_once: int = 64,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Query ids, row ids and inner products of the best ``neighbors`` rows for each query among ``rows``.

    ``bounds`` holds an inner product that each query's neighbours reach in
    any case. After a random rotation, the share of a squared distance that
    lies in the first d of D dimensions has mean d / D and the variance of a
    beta distribution. A candidate is abandoned if its partial distance
    exceeds what a row at the bound would show, by ``doubt`` standard errors.
    """
    turned = index.lift(rows) @ index.rotation
    asked = np.concatenate([queries, np.zeros((len(queries), 1))], axis=1) @ index.rotation
    limits = np.maximum((queries**2).sum(axis=1) + index.longest**2 - 2 * bounds, 0) * (1 + 1e-9) + 1e-9 * index.longest**2
    dims = turned.shape[1]
    for first in range(0, len(queries), at_once):
        q, limit = asked[first : first + at_once], limits[first : first + at_once]
        partial = np.zeros((len(q), len(rows)))
        who = which = None
        for start in range(0, dims, block):
            end = min(start + block, dims)
            a, b = q[:, start:end], turned[:, start:end]
            share = min(1.0, end / dims + doubt * np.sqrt(2 * end * (dims - end) / (dims**2 * (dims + 2))))
            if who is None:
                # Most candidates are still in the race: one matrix product extends all of them.
                partial += (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * (a @ b.T)
                stay = partial <= (limit * share)[:, None]
                if end == dims or np.count_nonzero(stay) < stay.size / 10:
                    who, which = np.nonzero(stay)
                    partial = partial[who, which]
            else:
                partial = partial + ((a[who] - b[which]) ** 2).sum(axis=1)
                stay = partial <= limit[who] * share
                who, which, partial = who[stay], which[stay], partial[stay]
        other = query_ids[first + who] != row_ids[which]
        who, which = first + who[other], which[other]
        # Products are summed dimension by dimension, so that equal vectors get equal scores.
        exact = np.zeros(len(who))
        for d in range(queries.shape[1]):
            exact += rows[which, d] * queries[who, d]
        order = np.lexsort((row_ids[which], -exact, who))
        who, which, exact = who[order], which[order], exact[order]
        best = np.arange(len(who)) - np.searchsorted(who, who) < neighbors
        yield query_ids[who[best]], row_ids[which[best]], exact[best]


def nearest_neighbors(
    vectors: DataFrame, asked: Column, vector: str = "embedding", key: str = "vec_id", neighbors: int = 20,
    sample: int = 8000, recall: float = 0.97, rows_per_task: int = 8000, queries_per_task: int = 4000,
) -> DataFrame:
    """The ``neighbors`` nearest other rows of every row where ``asked`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    inner product in double precision; ties go to the smaller id. A row never
    finds its own id, and of several rows with one id the least vector counts.
    Vectors that are null or zero or hold null or non-finite numbers take no
    part, nor do those of another length than most.

    The index is fitted on about ``sample`` rows drawn by a hash of the id;
    every row is indexed. A list of any size is dealt out to tasks of about
    ``rows_per_task`` rows and ``queries_per_task`` queries.
    """
    spark = vectors.sparkSession
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fine = lambda v: ~F.isnan(v) & (F.abs(v) < float("inf"))
    given = vectors.select(vectors[quoted(key)].cast("long").alias("id"), vectors[quoted(vector)].cast("array<double>").alias("v"), F.coalesce(asked, F.lit(False)).alias("asked"))
    valid = given.where("id is not null and v is not null").where(F.forall("v", lambda v: v.isNotNull() & fine(v)) & F.exists("v", lambda v: v != 0))
    valid = saved(valid.groupBy("id").agg(F.min("v").alias("v"), F.max("asked").alias("asked")))
    square = F.aggregate("v", F.lit(0.0), lambda s, v: s + v * v)
    lengths = valid.groupBy(F.size("v").alias("dims")).agg(F.count("*").alias("n"), F.sqrt(F.max(square)).alias("longest"))
    common = lengths.orderBy(F.desc("n"), "dims").first()
    if common is None:
        return empty
    dims, total, longest = common
    valid = valid.where(F.size("v") == dims)
    share = int(min(1.0, sample / total) * 1e6)
    drawn = valid.where(F.pmod(F.xxhash64("id", F.lit("index")), F.lit(1_000_000)) < max(share, 1)).select("id", "v").collect()
    if not drawn:
        drawn = valid.select("id", "v").limit(sample).collect()
    drawn.sort(key=lambda r: r["id"])
    index = fit_index(np.array([r["v"] for r in drawn]), longest, int(min(1024, max(1, np.sqrt(total) / 4))), neighbors, recall)
    sample_ids = np.array([r["id"] for r in drawn])

    def home(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = index.lift(np.stack(batch["v"].to_numpy()))
            batch["list"] = (x @ index.centroids.T - (index.centroids**2).sum(axis=1) / 2).argmax(axis=1)
            yield batch

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            q = np.stack(batch["v"].to_numpy())
            products = q @ index.sample.T
            products[batch["id"].to_numpy()[:, None] == sample_ids[None, :]] = -np.inf
            # The bound comes from rows in the lists visited, so at least that many are found there.
            lists = np.argsort(-_affinity(q, index.centroids), axis=1)[:, : index.probes]
            visited = np.zeros((len(q), len(index.centroids)), dtype=bool)
            np.put_along_axis(visited, lists, True, axis=1)
            products[~visited[:, index.homes]] = -np.inf
            reach = 2 * neighbors
            bound = np.partition(products, -reach, axis=1)[:, -reach] if products.shape[1] > reach else -np.inf
            batch["bound"] = np.maximum(bound, -4 * longest**2)
            batch["lists"] = list(lists)
            yield batch

    rows = saved(valid.select("id", "v").mapInPandas(home, "id long, v array<double>, list long"))
    queries = valid.where("asked").select("id", "v").mapInPandas(visits, "id long, v array<double>, bound double, lists array<long>")
    queries = saved(queries)
    visited = queries.select(F.explode("lists").alias("list")).groupBy("list").agg(F.count("*").alias("n_queries"))
    sizes = rows.groupBy("list").agg(F.count("*").alias("n_rows")).join(visited, "list")
    parts = sizes.select("list", F.ceil(F.col("n_rows") / rows_per_task).alias("row_parts"), F.ceil(F.col("n_queries") / queries_per_task).alias("query_parts"))
    parts = F.broadcast(parts)  # one row per list, of which there are at most 1024
    part = lambda n: F.pmod(F.xxhash64("id", F.lit("part")), F.col(n))
    spread = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    dealt_rows = rows.join(parts, "list").select("list", part("row_parts").alias("r"), spread("query_parts").alias("q"), "id", "v")
    dealt_queries = queries.select("id", "v", "bound", F.explode("lists").alias("list")).join(parts, "list")
    dealt_queries = dealt_queries.select("list", spread("row_parts").alias("r"), part("query_parts").alias("q"), "id", "v", "bound")

    def search(asking: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        names = ["query_id", "vec_id", "score"]
        if not len(asking) or not len(there):
            return pd.DataFrame([], columns=names)
        q, x = np.stack(asking["v"].to_numpy()), np.stack(there["v"].to_numpy())
        found = scan(q, asking["bound"].to_numpy(), asking["id"].to_numpy(), x, there["id"].to_numpy(), index, neighbors)
        return pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*found)))))

    near = dealt_queries.groupBy("list", "r", "q").cogroup(dealt_rows.groupBy("list", "r", "q"))
    found = near.applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbors).select("query_id", "rank", "vec_id", "score")
