"""The quality classifier on held-out labels and odd tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from orderlens.llm import quality

LABELS = "doc_id long, quality int, toxic int"


def test_held_out_accuracy(spark, sf001):
    folder = os.path.join(os.path.dirname(sf001), "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{x}.parquet") for x in ("documents", "labels"))
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels))
    held = scored.join(labels, "doc_id").filter(quality.is_held_out(F.col("doc_id")))
    right = held.groupBy("quality").agg(F.avg(((F.col("score") >= 0.5) == (F.col("quality") == 1)).cast("int"))).collect()
    assert {r[0] for r in right} == {0, 1}
    assert all(r[1] > 0.9 for r in right)


def test_odd_rows_and_labels(spark, documents):
    texts = ["", None, "plain words in a row", "!!! ??? ***", "x" * 300_000, "plain words in a row"]
    docs = documents([*enumerate(texts), (None, "no key"), (3, "same key")]).withColumn("score", F.lit("old"))
    labels = spark.createDataFrame([(2, 1, 0), (3, 0, 0), (3, 1, 0), (4, None, 0), (None, 1, 0), (77, 1, 1)], LABELS)
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels))
    rows = scored.collect()
    assert len(rows) == 8
    assert all(0 <= r.score <= 1 for r in rows)
    assert len({r.score for r in rows if r.text == texts[2]}) == 1


def test_without_labels_or_documents(spark, documents):
    docs, labels = documents([(1, "a"), (2, None)]), spark.createDataFrame([], LABELS)
    assert [r.score for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()] == [0.5, 0.5]
    assert quality.score_quality(documents([]), quality.fit_quality(documents([]), labels)).count() == 0
