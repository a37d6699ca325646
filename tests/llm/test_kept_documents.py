"""Filters over documents with clashing column names, nulls and repeated rows; texts are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventide.llm import decontaminate, quality, secrets

ITEM = "the quick brown fox jumps over the lazy dog while seven wizards quietly brew green tea"
CLASHING = ["_quality", "_statistics", "_leaks", "_found", "_spans", "_doc", "_key"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, "plain words"), (1, "plain words"), (2, None), (3, f"before {ITEM} after"), (None, "password = hunter2hunter2")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit(f"own {c}") for c in CLASHING})


def kept(df) -> list:
    assert all(r[c] == f"own {c}" for r in df.collect() for c in CLASHING)
    return sorted((r.doc_id for r in df.collect()), key=str)


def test_documents_with_clashing_columns(spark, docs):
    benchmark = spark.createDataFrame([(9, ITEM)], "item_id long, text string")
    assert kept(decontaminate.drop_leaks(docs, benchmark)) == [1, 1, 2, None]
    assert kept(secrets.drop_secrets(docs)) == [1, 1, 2, 3]


def test_without_labels_every_document_stays(spark, docs):
    nothing = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert kept(quality.keep_good(docs, nothing)) == [1, 1, 2, 3, None]


def test_rejected_documents_go(spark, medium):
    labelled = spark.read.parquet(f"{medium}/documents.parquet").withColumns({c: F.lit(f"own {c}") for c in CLASHING})
    good = quality.keep_good(labelled, spark.read.parquet(f"{medium}/labels.parquet"))
    assert good.columns == labelled.columns and 0 < len(kept(good)) < labelled.count()
