"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from orderlens.llm import ngram_join
from orderlens.llm.count_tree import linking_pairs


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(found) < words:
        return {tuple(found)} if found else set()
    return {tuple(found[k : k + words]) for k in range(len(found) - words + 1)}


def expected(rows, words, percent):
    sets = [shingles(t, words) for _, t in rows]
    root, links = list(range(len(rows))), [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and sets[a]:
            links[a] += 1
            links[b] += 1
            root = [root[a] if x == root[b] else x for x in root]
    ids = {}
    for (i, _), r in zip(rows, root, strict=True):
        ids[r] = min((x for x in (i, ids.get(r)) if x is not None), default=None)
    return sorted(((i, len(s), ids[r], n) for (i, _), s, r, n in zip(rows, sets, root, links, strict=True)), key=str)


def edited(text, rng, share):
    return " ".join(rng.choice(["new", "Ünd", "other"]) + str(rng.random()) if rng.random() < share else w for w in text.split(" "))


def made_texts(seed):
    """Made-up families of near copies around every likely similarity, chains and odd texts."""
    rng = random.Random(seed)
    line = "this line stands in very many of the documents and says nothing"
    texts = [None, "", " \t ", "one", "ONE", "one two", "one  two", "One two three", "a b c d e f g h i j k", "a b c d e f g h i j x"]
    for size in (12, 30, 60, 150, 400):
        for _ in range(3):
            base = " ".join(rng.choice(["w", "v"]) + str(rng.randrange(5000)) for _ in range(size))
            texts += [base, base.upper(), base + "\n" + line, edited(base, rng, 0.004)]
            near = base
            for share in (0.004, 0.01, 0.01, 0.02, 0.05):
                near = edited(near, rng, share)
                texts += [near, near + " tail"]
    texts += [f"{line} {k}" for k in range(20)]
    ids = rng.sample(range(10_000), len(texts))
    return [*zip(ids, texts, strict=True), (None, "one"), (None, "alone here with no key"), (7, "same key"), (7, "another text"), (7, "same key")]


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_a_comparison_of_all_pairs(documents, words, percent, monkeypatch):
    # Small groups, so that they are also cut into parts.
    monkeypatch.setattr(ngram_join, "GROUP_SHINGLES", 4000)
    rows = made_texts(words)
    found = ngram_join.similar_documents(documents(rows).repartition(3), words, percent)
    result = sorted(((r.doc_id, r.n_shingles, r.component_id, r.n_links) for r in found.collect()), key=str)
    assert result == expected(rows, words, percent)
    assert len({r[2] for r in result}) < len(rows) - 20


def test_similar_sets_share_a_cell():
    rng = np.random.default_rng(5)
    for percent in (70, 80, 90, 95):
        cells = ngram_join.Cells(percent)
        for _ in range(300):
            size = int(rng.integers(1, 400))
            base = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
            cut = int(len(base) * rng.random() * (100 - percent) / 100)
            extra = int((len(base) - cut - percent * len(base) / 100) * 100 / percent)
            other = np.unique(np.concatenate([base[cut:], rng.integers(0, 2**63, max(extra, 0), dtype=np.uint64)]))
            if 100 * len(np.intersect1d(base, other)) >= percent * len(np.union1d(base, other)):
                assert np.intersect1d(cells.of(base), cells.of(other)).size


def test_tree_search_finds_every_linked_pair():
    rng = np.random.default_rng(1)
    sets = []
    for _ in range(60):
        base = np.unique(rng.integers(0, 2**63, int(rng.integers(5, 300)), dtype=np.uint64))
        sets += [base, base[: int(len(base) * 0.95)], base[: int(len(base) * 0.6)]]
    def group(links):
        root = list(range(len(sets)))
        for a, b in links:
            root = [root[a] if x == root[b] else x for x in root]
        return [root.index(x) for x in root]
    linked = [(a, b) for a, b in combinations(range(len(sets)), 2) if len(np.intersect1d(sets[a], sets[b])) * 10 >= 9 * len(np.union1d(sets[a], sets[b]))]
    assert group(linking_pairs(sets, 90)) == group(linked)
    across = [(a, b) for a, b in linked if a < 50 <= b]
    assert group(linking_pairs(sets, 90, split=50)) == group(across)


def test_empty_table(documents):
    assert ngram_join.similar_documents(documents([])).count() == 0
    assert ngram_join.similar_documents(documents([(1, None), (2, "")])).count() == 2
