"""Keywords and side-by-side cells against plain Python."""

import math
from collections import Counter, defaultdict

from pointsift.plans.corpus_queries import document_keywords
from pointsift.plans.file_queries import point_file_top_cells_per_rule


def test_keywords(spark, scratch_dir):
    texts = {1: "a b b c", 2: "a  c", 3: None, 4: "", 5: "a b d d d"}
    rows = [(i, "f", i, t) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, file_name string, line_no long, text string").write.parquet(f"{scratch_dir}/doc_lines.parquet")
    counts = {i: Counter(t.split(" ")) for i, t in texts.items() if t is not None}
    spread = Counter(w for c in counts.values() for w in c)
    expected = []
    for i, c in counts.items():
        scored = sorted((-round(n * math.log(5 / spread[w]), 6), w, n) for w, n in c.items())
        expected += [(i, r, w, n, -s) for r, (s, w, n) in enumerate(scored, 1)]
    assert sorted(tuple(r) for r in document_keywords(spark, scratch_dir).collect()) == sorted(expected)


def test_cells_under_both_rules(spark, scratch_dir):
    lines = ["-0.001,0.001", "0.001,0.001", "1e300,2", "-3,-3", "5,5", "5,5", "-0.0,7"]
    rows = [(n, "f.csv", n, line) for n, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string").write.parquet(f"{scratch_dir}/point_lines.parquet")
    side, cells = 0.02 / (2 * math.sqrt(2)), defaultdict(Counter)
    for line in lines:
        x, y = map(float, line.split(","))
        for rule, less in (("shift", 1), ("truncate", 0)):
            cells[rule][tuple(float(math.trunc(v / side)) - less * (v < 0) for v in (x, y))] += 1
    top = {r: sorted((n, *c) for c, n in cells[r].items())[:5] for r in cells}
    got = {r["rank"]: r for r in point_file_top_cells_per_rule(spark, scratch_dir).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    for rule, found in top.items():
        assert [(got[k][f"{rule}_size"], got[k][f"{rule}_i"], got[k][f"{rule}_j"]) for k in range(1, len(found) + 1)] == found
