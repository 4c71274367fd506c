"""From raw documents to token ids: the cleaning stages of a training corpus, in order.

Each stage takes (spark, documents, folder of the tables) and returns the documents that it keeps, with
the columns they came with. The last one returns token ids. Stages are written as Parquet, and each
reads what the one before wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import bpe_codec, decontamination, line_templates, ngram_join, quality
from orderlens.llm.queries import read_table, tokenizer_file
from orderlens.llm.storage import write_shared


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier scores 0.5 or more."""
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    scored = quality.score_quality(docs, model, score="quality_score")
    return scored.filter("quality_score >= 0.5").select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines whose template recurs across them."""
    cleaned = line_templates.drop_template_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is linked by a Jaccard similarity of 0.8 on 5-word shingles."""
    return ngram_join.drop_similar_documents(docs, words=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    marked = decontamination.mark_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return marked.filter(F.size("leaks") == 0).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its token ids, packed as little-endian 32-bit numbers, instead of its text."""
    lexicon = bpe_codec.build_lexicon(docs, tokenizer_file())
    encoded = bpe_codec.encode_texts(docs, tokenizer_file(), lexicon)
    tokens = (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens")
    return encoded.select(*(x for x in docs.columns if x != "text"), tokens, "token_ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_documents),
    ("boilerplate", drop_boilerplate),
    ("near duplicates", keep_one_of_similar),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_shared(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
