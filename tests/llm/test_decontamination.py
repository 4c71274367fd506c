"""Benchmark passages planted in documents, and the parts of the search."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from orderlens.llm import decontamination as leaks

ITEMS = "item_id long, text string, extra int"


def made_words(rng, count):
    common = ["the", "of", "and", "to", "in", "is", "was", "that"]
    return [rng.choice(common) if rng.random() < 0.4 else f"w{rng.randrange(3000)}" for _ in range(count)]


def test_planted_passages_are_found(spark, documents):
    rng = random.Random(3)
    items = [(k, " ".join(made_words(rng, rng.randrange(15, 90))), 0) for k in range(60)]
    texts, planted = [], {}
    for k in range(240):
        words = made_words(rng, rng.randrange(0, 500))
        if k < 120:
            passage = items[k % 60][1].split()
            if k >= 60:  # a paraphrase: every fifth word differs, but for the end
                passage = [f"new{n}" if n % 5 == 0 and n < len(passage) - 5 else w for n, w in enumerate(passage)]
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage
            planted[k] = k % 60
        elif k < 180:  # a phrase of a passage is no leak
            words[:0] = items[k % 60][1].split()[:6]
        texts.append((k, " ".join(words).upper()))
    texts += [(None, items[0][1]), (500, None), (501, ""), (502, "x " * 100_000)]
    benchmark = spark.createDataFrame([*items, (98, None, 0), (99, " ", 0)], ITEMS)
    docs = documents(texts).withColumn("leaks", F.lit(1))
    found = leaks.mark_leaks(docs, benchmark).select("doc_id", "leaks").collect()
    assert len(found) == len(texts)
    assert {(r.doc_id, x.item_id) for r in found for x in r.leaks} == {*planted.items(), (None, 0)}


def test_passages_with_half_of_their_words_are_found(spark, documents):
    rng = random.Random(6)
    items = [(k, " ".join(made_words(rng, rng.randrange(15, 90))), 0) for k in range(60)]
    texts, planted = [], set()
    for k in range(900):
        passage = items[k % 60][1].split()
        inner = len(passage) - leaks.ANSWER_WORDS
        kept = -int(-len(passage) * (0.5, 0.55, 0.6)[k % 3] // 1) - leaks.ANSWER_WORDS
        changed = set(rng.sample(range(inner), inner - kept))
        words = made_words(rng, rng.randrange(0, 300))
        at = rng.randrange(len(words) + 1)
        words[at:at] = [f"new{n}" if n in changed else w for n, w in enumerate(passage)]
        texts.append((k, " ".join(words)))
        planted.add((k, k % 60))
    found = leaks.mark_leaks(documents(texts), spark.createDataFrame(items, ITEMS)).select("doc_id", "leaks").collect()
    assert planted <= {(r.doc_id, x.item_id) for r in found for x in r.leaks}


def test_common_words_is_the_longest_common_subsequence():
    rng = np.random.default_rng(0)
    for _ in range(100):
        a, b = (rng.integers(0, 6, rng.integers(1, 40)) for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert leaks.common_words(leaks.word_places(a), len(a), b.tolist()) == table[-1, -1]


def test_empty_tables(spark, documents):
    nothing = spark.createDataFrame([], ITEMS)
    assert [r.leaks for r in leaks.mark_leaks(documents([(1, "a")]), nothing).collect()] == [[]]
    assert leaks.mark_leaks(documents([]), spark.createDataFrame([(1, "a b c", 0)], ITEMS)).count() == 0
