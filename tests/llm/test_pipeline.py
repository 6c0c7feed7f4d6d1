"""Every stage of the pipeline on odd rows; all texts are made up for the tests."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rejected string"


def test_stages_keep_columns_and_take_effect(spark, scratch_dir):
    prose = lambda seed: " ".join(random.Random(seed).choices("the fox and an owl met by our old mill when rain fell".split(), k=60))
    rows = [(i, prose(i), "en", f"src{i % 3}", 1, "x") for i in range(60)]
    rows += [(i, prose(i).replace(" ", "$$$ "), "en", "src1", 1, None) for i in range(60, 120)]
    rows += [(120, prose(0), "en", None, None, None), (121, None, None, None, None, None), (122, "", "en", "src1", 0, "")]
    rows += [(123, prose(500) + " password: abc123xyz", "en", "src2", 1, "y")]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    docs.where("doc_id < 120").selectExpr("doc_id", "if(doc_id < 60, 1, 0) quality", "0 toxic").write.parquet(f"{scratch_dir}/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, kept, scratch_dir).write.parquet(f"{scratch_dir}/{name}")
        kept = spark.read.parquet(f"{scratch_dir}/{name}")
        assert kept.columns == docs.columns
        assert stage(spark, docs.limit(0), scratch_dir).count() == 0
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert set(texts) == {*range(60), 123} and texts[123].endswith(" [secret]")
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).select("doc_id").distinct().collect()} == set(texts)


def test_one_row_of_each_group_of_near_copies_stays(spark, scratch_dir):
    prose = lambda seed: " ".join(random.Random(seed).choices("the fox and an owl met by our old mill when rain fell".split(), k=60))
    rows = [(7, prose(1)), (7, prose(1)), (7, prose(2)), (3, prose(2)), (7, prose(3)), (None, prose(4)), (None, prose(4)), (None, prose(1))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, scratch_dir).collect()]
    assert sorted(kept, key=str) == sorted([(7, prose(1)), (3, prose(2)), (7, prose(3)), (None, prose(4))], key=str)
