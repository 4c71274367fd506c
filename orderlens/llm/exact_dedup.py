"""Exact duplicates by content hash with a comparison of the bytes, in DataFrame functions only.

Two texts are equal when they are the same after each run of spaces, tabs and line breaks became one
space. A NULL text counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Runs that are not already one space: the usual single space between words is left alone.
_RUNS = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """``text`` with each run of white space as one space; NULL as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _RUNS, " ")


def hash_128(text: Column) -> Column:
    """A 128-bit hash of the content."""
    return F.unhex(F.md5(text.cast("binary")))


def exact_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    content_hash: Callable[[Column], Column] = hash_128,
) -> DataFrame:
    """The group of equal texts that each row belongs to, one row per row of ``docs``.

    Returns the key, ``keep_id`` (smallest key of the group; its row stays), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text. Groups are made by hash and bytes together, so texts that
    merely share a hash stay apart. When a row is repeated with its key, one of the copies is kept. A
    NULL key stays only where its group has no other. Other columns of ``docs`` are not read.

    Copies are counted in each task before the shuffle, so a group of any size reaches the next task as
    a few rows.
    """
    content = docs.select(F.col(key).alias("id"), normalised(F.col(text)).alias("content"))
    content = content.select("id", "content", content_hash(F.col("content")).alias("hash"))
    groups = (
        content.groupBy("hash", "content")
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("hash", F.sha2(F.col("content").cast("binary"), 256).alias("text_sha256"), "keep_id", "group_size")
    )
    rows = (
        content.select("id", "hash", F.sha2(F.col("content").cast("binary"), 256).alias("text_sha256"))
        .groupBy("id", "hash", "text_sha256")
        .agg(F.count("*").alias("copies"))
    )
    return (
        rows.join(groups, ["hash", "text_sha256"])
        .select("*", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
        .select(
            F.col("id").alias(key),
            "keep_id",
            "group_size",
            (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text: the one with the smallest key, all columns kept."""
    row = F.struct(F.col(key).isNull().alias("last"), F.col(key).alias("id"), F.struct("*").alias("row"))
    content = normalised(F.col(text))
    return docs.groupBy(hash_128(content), content).agg(F.min(row).alias("first")).select("first.row.*")
