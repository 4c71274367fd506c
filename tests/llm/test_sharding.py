"""Jump consistent hashing: stability, balance and positions within shards."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from orderlens.llm import sharding


def test_growth_moves_rows_only_into_the_new_shard(spark):
    keys = spark.range(4000)
    for shards in (1, 2, 23, 24, 25, 60):
        rows = keys.select(
            sharding.shard_of(F.col("id"), shards).alias("a"), sharding.shard_of(F.col("id"), shards + 1).alias("b")
        ).collect()
        assert {r.a for r in rows} <= set(range(shards))
        moved = [r.b for r in rows if r.a != r.b]
        assert set(moved) == {shards}
        assert 0.5 < len(moved) * (shards + 1) / len(rows) < 1.6


def test_long_walks_agree_with_short_ones(spark, monkeypatch):
    keys = spark.range(500)
    usual = keys.select("id", sharding.shard_of(F.col("id"), 50).alias("s")).collect()
    monkeypatch.setattr(sharding, "_USUAL_JUMPS", 2)
    assert keys.select("id", sharding.shard_of(F.col("id"), 50).alias("s")).collect() == usual


def test_documents_with_odd_rows(documents):
    texts = [(i % 40, f"text é {i}") for i in range(300)] + [(None, None), (None, "x"), (7, ""), (7, "")]
    rows = sharding.shard_documents(documents(texts).repartition(5), 8).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in texts
    )
    slots, shards = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        shards[r.doc_id].add((r.shard, r.grown_shard))
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert all(len(x) == 1 for x in shards.values())


def test_empty_table_and_bad_count(documents):
    assert sharding.shard_documents(documents([]), 4).count() == 0
    with pytest.raises(ValueError):
        sharding.shard_of(F.col("x"), 0)
