"""Word statistics on hand-built documents."""

from pointsift.operators import words as w


def docs(spark, texts):
    return spark.createDataFrame(
        [(i + 1, "f", i + 1, t) for i, t in enumerate(texts)],
        "doc_id long, file_name string, line_no long, text string",
    )


def counts(df):
    return {r["word"]: r["n"] for r in df.collect()}


def test_empty_words_case_and_punctuation(spark):
    d = docs(spark, ["a bb a", "bb  c", "", "A a. "])
    got = counts(w.word_count(d))
    assert got == {"": 3, "a": 2, "bb": 2, "c": 1, "A": 1, "a.": 1}
    stats = w.vocabulary_stats(w.word_count(d)).first()
    assert stats["n_distinct_words"] == 6
    assert abs(stats["avg_word_length"] - 7 / 6) < 1e-12


def test_code_points(spark):
    d = docs(spark, ["é \U0001F600 é", "é"])
    got = counts(w.word_count(d))
    assert got == {"é": 2, "\U0001F600": 1, "é": 1}
    lengths = {r["length"]: r["n_words"] for r in w.word_length_histogram(w.word_count(d)).collect()}
    assert lengths == {1: 2, 2: 1}


def test_tab_is_not_a_separator_and_line_breaks_are(spark):
    assert counts(w.word_count(docs(spark, ["a\tb a"]))) == {"a\tb": 1, "a": 1}
    assert counts(w.word_count(docs(spark, ["a\nb\r\na"]))) == {"a": 2, "b": 1}
    assert counts(w.word_count(docs(spark, ["a\rb"]))) == {"a": 1, "b": 1}


def test_null_text_has_no_words(spark):
    d = docs(spark, [None, "x"])
    assert counts(w.word_count(d)) == {"x": 1}
    per_doc = {r["doc_id"]: (r["n_words"], r["n_distinct"]) for r in w.words_per_document(d).collect()}
    assert per_doc == {1: (0, 0), 2: (1, 1)}


def test_strategies_agree(spark):
    d = docs(spark, ["the the cat", "the dog  ", "", "cat\r\ncat", None] * 7).repartition(3)
    plain = counts(w.word_count(d))
    assert counts(w.word_count_salted(d, 4)) == plain
    assert counts(w.word_count_salted(d, 1)) == plain
    assert counts(w.word_count_by_partition(d)) == plain
    tf = w.term_frequencies(d).groupBy("word").sum("tf").collect()
    assert {r[0]: r[1] for r in tf} == plain


def test_document_frequency_and_top_words(spark):
    d = docs(spark, ["a a b", "b c", "a"])
    df = {r["word"]: r["n_docs"] for r in w.document_frequency(d).collect()}
    assert df == {"a": 2, "b": 2, "c": 1}
    top = [(r["rank"], r["word"], r["n"]) for r in w.top_words(w.word_count(d), 2).orderBy("rank").collect()]
    assert top == [(1, "a", 3), (2, "b", 2)]


def test_duplicate_documents(spark):
    d = docs(spark, ["x y", "x y", "x y ", None, None, "", ""])
    got = {r["doc_id"]: (r["first_doc_id"], r["n_copies"]) for r in w.duplicate_documents(d).collect()}
    assert got == {1: (1, 2), 2: (1, 2), 6: (6, 2), 7: (6, 2)}


def test_heavy_hitters_and_estimate(spark):
    d = docs(spark, ["a " * 50 + "b c d", "a b"])
    hh = {r["word"]: r["n_est"] for r in w.heavy_hitters(d, 0.1).collect()}
    assert hh == {"a": 51}
    est = w.approx_distinct_words(d).first()["n_distinct_est"]
    assert abs(est - 5) <= 1
