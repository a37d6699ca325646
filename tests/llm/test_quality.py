from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from eventide.llm import quality


def test_held_out_documents_are_told_apart(spark, medium):
    labels = spark.read.parquet(f"{medium}/labels.parquet").select("doc_id", "quality")
    held = quality.document_quality(spark, medium).where("held_out").join(labels, "doc_id").toPandas()
    assert len(held) > 50 and (held.predicted == held.quality).mean() > 0.95
    assert held.score.between(0, 1).all()


def test_rules_score_as_columns_as_they_do_in_numpy(spark):
    rng = np.random.default_rng(1)
    rows = {"a": rng.random(400), "b": rng.random(400)}
    labels = ((rows["a"] > 0.4) & (rows["b"] <= 0.7)).astype(float)
    model = quality.fit(rows, labels)
    total = model.intercept + sum(w * r.holds(rows) for r, w in model.weights.items())
    assert ((total > 0) == labels).mean() > 0.95
    frame = spark.createDataFrame([tuple(map(float, r)) for r in zip(*rows.values())], "a double, b double")
    got = np.array([r.score for r in frame.select(model.score({n: F.col(n) for n in rows}).alias("score")).collect()])
    assert np.allclose(np.sort(got), np.sort(1 / (1 + np.exp(-total))))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 3), (1, "", 3), (None, "word " * 50_000, 3), (2, "\n\t", 3)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, None), (5, 1), (None, 1)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    got = quality.with_score(docs, model).collect()
    assert len(got) == 4 and {r.score for r in got} == {0.5}
    assert quality.with_score(docs, model, "found").columns == ["doc_id", "text", "score", "found"]
    assert quality.keep_good(docs.limit(0), labels.limit(0)).collect() == []
