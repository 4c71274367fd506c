"""Collocations against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from orderlens.llm import collocations

SCHEMA = "doc_id long, text string, lang string, rank string, phrase string"


def plain(rows, top):
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, held in counts.items():
        n = sum(c for p, c in held.items() if len(p) == 1)
        frequent = {p: c for p, c in held.items() if len(p) > 1 and c >= 10}
        found = []
        for phrase, a in frequent.items():
            if any(len(q) > len(phrase) and phrase in (q[:2], q[1:]) and 100 * c >= 50 * a for q, c in frequent.items()):
                continue
            score, k = min((10**6 * a * a // (held[phrase[:k]] * held[phrase[k:]]), k) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), held[phrase[:k]], held[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(result)


@pytest.mark.parametrize(("part", "top"), [(12 << 20, 2000), (7, 12)])
def test_counts_parts_and_ranks(spark, monkeypatch, part, top):
    monkeypatch.setattr(collocations, "_PART", part)
    made = random.Random(5)
    words = ["the", "The", "of", "été", "É", "a\x00b", "New", "York", "日本", "x-y", "of the", "in New York", "a a a"]
    rows = [(None, "en"), ("", "en"), (" .,;\t\n", "de"), ("the " * 3000, None), ("x" * 5000, "und")]
    rows += [
        ("".join(made.choice(words) + made.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r\n", "!?"]) for _ in range(made.randint(1, 80))), made.choice(["en", "de", None]))
        for _ in range(300)
    ]
    docs = spark.createDataFrame([(i, *row, "unused", "unused") for i, row in enumerate(rows)], SCHEMA).repartition(4)
    found = collocations.mine_collocations(docs, top=top)
    assert sorted(map(tuple, found.collect())) == plain(rows, top)


def test_exact_scores_of_large_counts(spark):
    counts = [(900_000_000_000_001, 900_000_000_000_002, 900_000_000_000_013), (10, 10, 10), (3_000_000_019, 4_000_000_007, 5_000_000_029)]
    found = collocations._scored(spark.createDataFrame(counts, "a long, l long, r long")).collect()
    assert [x.score for x in found] == [10**6 * a * a // (l * r) for a, l, r in counts]


def test_empty_table(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_many_different_words_are_counted_in_halves(monkeypatch):
    tokens = [b"%d" % (i % 9) for i in range(60)] + [b",", b","]
    whole = collocations._triples(tokens)
    monkeypatch.setattr(collocations, "_BITS", 3)
    halves = Counter()
    for pair, third, count in zip(*(x.to_pylist() for x in collocations._triples(tokens)), strict=True):
        halves[pair, third] += count
    assert halves == {(pair, third): count for pair, third, count in zip(*(x.to_pylist() for x in whole), strict=True)}
