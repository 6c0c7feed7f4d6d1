import numpy as np
from pyspark.sql import functions as F

from pointsift.llm.nearest import nearest_neighbors


def brute_force(vectors, ids, asked, count):
    for i in asked:
        scores = vectors @ vectors[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:count]
        yield ids[i], [ids[j] for j in order]


def test_recall_and_order_against_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, size=(3000, 1))
    x[1000:1900] = x[1000]  # one vector that very many rows have
    ids = np.arange(3000)
    rows = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, x)], "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in nearest_neighbors(rows, F.col("vec_id") % 50 == 0, neighbors=10, sample=600, rows_per_task=300, queries_per_task=20).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    hits = 0
    for query, best in brute_force(x, ids, range(0, 3000, 50), 10):
        got = sorted(found[query])
        assert [g[0] for g in got] == list(range(1, 11))
        assert all(abs(s - x[query] @ x[v]) < 1e-9 for _, v, s in got)
        hits += len(set(best) & {v for _, v, _ in got})
    assert hits >= 0.9 * 10 * 60


def test_unusable_vectors_take_no_part(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, None), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [None, 1.0]), (6, [1.0]), (7, [0.5, 0.5]), (7, [0.5, 0.5]), (None, [1.0, 1.0])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, score string")
    got = nearest_neighbors(table, F.col("vec_id") % 5 == 0, neighbors=5).collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in got] == [(0, 1, 1, 0.5), (0, 2, 7, 0.5)]
    assert nearest_neighbors(table.limit(0), F.lit(True)).count() == 0
