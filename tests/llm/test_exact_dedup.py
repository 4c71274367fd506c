"""Exact duplicates against a plain grouping of normalised texts."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from orderlens.llm import exact_dedup

ROWS = [
    (5, "a b"), (3, "a  b"), (9, "a\n\t b"), (4, "a b "), (1, None), (2, ""), (8, "A b"), (6, "a\u00a0b"),
    (7, "x" * 200_000), (11, "x" * 200_000), (12, "solo"), (12, "solo"), (None, "solo"), (None, "lone"), (13, " \r\n "), (14, "\x0b"),
]


def expected(rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    out = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        for k, i in enumerate(ids):
            first = i == keep and k == ids.index(keep)
            out.append((i, keep, len(ids), first, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out, key=str)


def test_groups(documents):
    found = exact_dedup.exact_duplicates(documents(ROWS).repartition(4))
    assert sorted(map(tuple, found.collect()), key=str) == expected(ROWS)


def test_texts_that_share_a_hash_stay_apart(documents):
    found = exact_dedup.exact_duplicates(documents(ROWS), content_hash=lambda text: F.length(text) % 2)
    assert sorted(map(tuple, found.collect()), key=str) == expected(ROWS)


def test_dropping_keeps_whole_rows(documents):
    docs = documents(ROWS)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted((r[0] for r in expected(ROWS) if r[3]), key=str)


def test_empty_table(documents):
    assert exact_dedup.exact_duplicates(documents([])).count() == 0
    assert exact_dedup.drop_exact_duplicates(documents([])).count() == 0
