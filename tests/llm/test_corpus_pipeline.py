"""The whole pipeline on a small table: each stage's effect on what it was given."""

import corpus_pipeline


def test_stages_pass_documents_on(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = stage(spark, before, sf01).checkpoint()
        assert docs.columns == columns
        assert docs.select("doc_id").subtract(before.select("doc_id")).isEmpty()
        assert 0 < docs.count() <= 2 * before.count()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sf01)
    assert pieces.where("start = 0").count() == docs.count()


def test_empty_table(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf01)
    assert docs.count() == 0
