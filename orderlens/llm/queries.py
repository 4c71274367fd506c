"""The corpus operators applied to whole tables, each as a function of (spark, folder of the tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (
    bpe_codec,
    collocations,
    decontamination,
    exact_dedup,
    licences,
    line_templates,
    ngram_join,
    personal_data,
    quality,
    sharding,
    token_counts,
    url_rules,
)
from orderlens.llm.licence_texts import LICENCES, NAMES

SHARDS = 40
TOKENIZER = "byte_bpe_50k.json"

# Host, path prefix and verdict of the rules in force.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = TOKENIZER) -> str:
    """Path of a public tokenizer's vocabulary, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles are at least 90 % alike."""
    return ngram_join.similar_documents(read_table(spark, folder, "documents"), words=3, percent=90)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages that documents hold, one row for each document and passage."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    marked = decontamination.mark_leaks(docs, read_table(spark, folder, "benchmark"))
    return marked.select("doc_id", F.inline("leaks"))


def token_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file())


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: numbers of matches, all spans, and a digest of the fixed forms'."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    digest = F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", digest, "spans")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels of two documents in three."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, read_table(spark, folder, "labels"))
    scored = quality.score_quality(docs, model)
    held_out = quality.is_held_out(F.col("doc_id")).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_templates.drop_template_lines(docs)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule that decides on each page's URL, and the verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, folder, "pages"), rules)


def codec_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    lexicon = bpe_codec.build_lexicon(docs, tokenizer_file())
    return bpe_codec.encode_texts(docs, tokenizer_file(), lexicon, decoded="decoded").select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and position of every document among 40 shards, and its shard among 41."""
    return sharding.shard_documents(read_table(spark, folder, "documents"), SHARDS)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group and fate of every document when equal texts are reduced to one."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def frequent_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most often occur together."""
    return collocations.mine_collocations(read_table(spark, folder, "documents"), top=2000)


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or carries a notice of.

    The score is the greatest share of a notice's words that the document holds; a name alone counts half.
    """
    found = licences.scan_licences(read_table(spark, folder, "documents"), LICENCES, NAMES)
    named, noticed = F.col("places.label"), F.col("notices.label")
    labels = [F.array_join(F.sort_array(F.array_distinct(x)), ",") for x in (named, F.concat(named, noticed))]
    covered = F.array_max(F.col("notices.covered"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.first").alias("first_word"), F.array_max("places.first").alias("last_word"),
        labels[0].alias("base_labels"), labels[1].alias("labels"),
        F.greatest(F.coalesce(covered, F.lit(0.0)), F.when(F.size("places") > 0, 0.5).otherwise(0.0)).alias("score"),
    )
