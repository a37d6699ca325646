from __future__ import annotations

import corpus_pipeline


def test_all_stages_over_the_smallest_tables(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    out = corpus_pipeline.run(spark, small)
    assert out.columns == [*docs.columns, "ids"]
    assert 0 < out.count() < docs.count()
    assert out.where("length(text) > 0 and length(ids) = 0").count() == 0
    assert out.where("text rlike 'token = \"[0-9a-f]{40}'").count() == 0


def test_stages_accept_an_empty_corpus(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small).count() == 0
