"""Licence names and notices against a direct search."""

from __future__ import annotations

import random
import re

from orderlens.llm import licences
from orderlens.llm.licence_texts import LICENCES, NAMES


def words_of(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def places_of(text, names):
    words = words_of(text)
    found = [(i, label) for name, label in names.items() for i in range(len(words)) if words[i : i + len(name.split())] == name.split()]
    return len(words), sorted(found)


def scan(spark, texts, notices=LICENCES, names=NAMES):
    docs = spark.createDataFrame([(i, t, "unused") for i, t in enumerate(texts)], "doc_id long, text string, places string").repartition(3)
    return {r.doc_id: r for r in licences.scan_licences(docs, notices, names).collect()}


def test_names_are_found_everywhere(spark, monkeypatch):
    monkeypatch.setattr(licences, "_PART", 20)
    made = random.Random(2)
    names = {"b a": "one", "a b a": "two", "a": "three", "c c": "four", "b": "five"}
    notices = {"n1": "a b a b c a a b", "n2": "c c c b a b a c", "n3": "b a b a b"}
    texts = [None, "", "...", "A-b A\n", "é b é", "c " * 500] + ["".join(made.choice("aabbcd") + made.choice(" -,") for _ in range(made.randint(1, 60))) for _ in range(200)]
    found = scan(spark, texts, notices, names)
    for i, text in enumerate(texts):
        assert (found[i].n_words, sorted((p.first, p.label) for p in found[i].places)) == places_of(text, names)


def test_runs_are_the_longest_that_licences_hold():
    made = random.Random(4)
    notices = {str(k): " ".join(made.choices("abc", k=30)) for k in range(3)}
    automaton = licences.LicenceAutomaton(notices, {"a c b": "x"})
    seen = []
    automaton._chained = lambda runs: seen.extend(runs) or []
    for _ in range(100):
        seen.clear()
        words = made.choices("abcd", (5, 5, 5, 1), k=80)
        automaton.scan(" ".join(words).encode())
        held = [f" {x} " for x in (*notices.values(), "a c b")]
        longest = [max(k for k in range(end + 1) if k == 0 or any(f" {' '.join(words[end - k : end])} " in x for x in held)) for end in range(81)]
        ends = [(end, k) for end, k in enumerate(longest) if k >= licences.RUN_WORDS and (end == 80 or longest[end + 1] != k + 1)]
        assert [(end, k) for end, k, _ in seen] == ends
        for end, k, state in seen:
            places = {(n, i + k) for n, x in enumerate(notices.values()) for i in range(30) if x.split()[i : i + k] == words[end - k : end]}
            assert set(automaton.ends[state]) == places


def test_notices_with_changes(spark):
    mit, apache = LICENCES["mit"].split(), LICENCES["apache"].split()
    changed = ["Example", *mit[:40], "(gratis)", *mit[41:90], *mit[95:]]
    texts = [
        "Some words. " + " ".join(mit) + " More words.", " ".join(changed), " ".join(mit[: len(mit) // 2]), " ".join(apache + ["x"] * 9 + apache),
        "This is free software, without warranty of any kind.", "Licensed under CC BY-NC 4.0.", " ".join(reversed(mit)), "Released under the MIT License.",
    ]
    found = scan(spark, texts)
    labels = [[x.label for x in found[i].notices] for i in range(len(texts))]
    assert labels == [["mit"], ["mit"], [], ["apache", "apache"], [], ["cc-by-nc"], [], []]
    size = len(words_of(LICENCES["mit"]))
    assert (found[0].notices[0].first, found[0].notices[0].last, found[0].notices[0].covered) == (2, size + 1, 1.0)
    assert found[1].notices[0].first == 1 and 0.9 < found[1].notices[0].covered < 1
    assert [x.label for x in found[7].places] == ["mit"]


def test_empty_table(spark):
    assert scan(spark, []) == {}
