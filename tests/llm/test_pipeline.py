"""The cleaning pipeline on the small sample tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from orderlens.llm.ngram_join import drop_similar_documents


def test_every_stage_keeps_the_columns(spark, odd):
    folder = odd
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before, columns = docs.count(), docs.columns
    for step, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.write_shared(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        after = docs.count()
        assert before * 0.5 < after <= before, step
        before = after
    final = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert final.count() == before
    assert final.filter(F.col("n_tokens") * 4 != F.octet_length("token_ids")).isEmpty()


def test_one_of_similar_documents_stays(documents):
    text = " ".join(f"w{k}" for k in range(200))
    rows = [(5, text), (3, text + " end"), (9, "other"), (9, "other"), (9, "another"), (None, text), (None, None), (1, ""), (2, None)]
    kept = drop_similar_documents(documents(rows).repartition(3)).collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted(
        [(3, text + " end"), (9, "other"), (9, "another"), (None, None), (1, ""), (2, None)], key=str
    )
