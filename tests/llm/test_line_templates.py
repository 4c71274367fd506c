"""Boilerplate lines against a plain count of templates."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from orderlens.llm.line_templates import DEPTH, drop_template_lines


def template(line):
    tokens = [("<*>" if re.search("[0-9]", x) else x) for x in re.split(r"[\x09-\x0D\x20]+", line) if x]
    return (len(tokens), *tokens[: max(DEPTH, math.ceil(len(tokens) / 2))]) if tokens else None


def word_triples(text):
    words = text.lower().split()
    return {tuple(words[k : k + 3]) for k in range(max(len(words) - 2, 1))} if words else set()


def expected(texts, least):
    """Lines stay unless their template is in ``least`` groups of texts that hold something new besides."""
    held = defaultdict(set)
    for text in filter(None, texts):
        for line in text.split("\n"):
            held[template(line)].add(text)
    held.pop(None, None)
    recurs = lambda line: len(held.get(template(line), ())) >= least
    lines = [line for text in filter(None, set(texts)) for line in text.split("\n")]
    known = set().union(*(word_triples(line) for line in lines if recurs(line)))
    own = {t: word_triples("\n".join(x for x in t.split("\n") if not recurs(x))) for t in filter(None, set(texts))}
    own = {t: triples for t, triples in own.items() if 2 * len(triples & known) < len(triples)}
    group = {t: t for t in own}
    for a in own:
        for b in own:
            if 4 * len(own[a] & own[b]) >= min(len(own[a]), len(own[b])) and group[a] != group[b]:
                old = group[b]
                group = {t: group[a] if g == old else g for t, g in group.items()}
    dropped = {k for k, found in held.items() if len({group[t] for t in found if t in group}) >= least}
    return [t and "\n".join(x for x in t.split("\n") if template(x) not in dropped) for t in texts]


def made_texts():
    """Made-up pages: own sentences between a footer with a changing year and a shared notice."""
    notice = "the content of this page is made available to all readers under terms that differ by country and year"
    texts = [f"Own words number{k}x here{f'. More of number{k}x' * k}\n\n  Copyright 20{k:02} Some  Owner\n{notice} {k * 'x'}z end" for k in range(12)]
    copy = "\n".join(f"A line of the copied text, {word}" for word in ("first", "second", "third"))
    return [*texts, *[copy] * 30, None, "", "\n", "Copyright 1999 Some Owner", "word " * 50_000]


def test_recurring_templates_go_and_copies_stay(documents):
    texts = made_texts()
    docs = documents([(k % 20 if k else None, t) for k, t in enumerate(texts)]).withColumns({"text_key": F.lit(1), "size": F.lit("x"), "dropped": F.lit(None)})
    found = drop_template_lines(docs)
    assert found.columns == [*docs.columns, "dropped_lines"]
    rows = found.collect()
    assert sorted((r.text for r in rows), key=str) == sorted(expected(texts, 5), key=str)
    assert sum("Copyright" in (r.text or "") for r in rows) == 0
    assert sum("copied text, second" in (r.text or "") for r in rows) == 30
    assert {r.dropped_lines for r in rows} == {0, 1, 2}


def edited_copies(rng, count):
    """Made-up copies of one text that differ in words and line breaks."""
    words = [f"{rng.choice('abcdefgh')}{rng.choice('aeiou')}{chr(97 + k % 26)}{chr(97 + k // 26 % 26)}" for k in range(1200)]
    breaks = {k for k in range(1200) if k % 40 == 39}
    for _ in range(count):
        rate = rng.choice([0.001, 0.005, 0.01, 0.03, 0.05])
        lines = "".join(
            (rng.choice(["new", "other", "", "two words"]) if rng.random() < rate else w) + ("\n" if (k in breaks) != (rng.random() < 0.002) else " ")
            for k, w in enumerate(words)
        )
        yield lines


def test_lines_of_a_large_family_of_edited_copies_stay(documents):
    texts = [*edited_copies(random.Random(4), 600)]
    assert len({t.count("\n") for t in texts}) > 5
    found = drop_template_lines(documents([*enumerate(texts)])).filter("dropped_lines > 0")
    assert found.count() == 0


def test_footer_of_pages_of_one_layout_goes(documents):
    rng = random.Random(8)
    footer = "All prices include tax and are valid while stocks last in the shops that take part"
    pages = ["\n".join([*(" ".join(f"w{rng.choice('abcdefghij')}{rng.choice('klmnopq')}{rng.choice('rstuvwxyz')}" for _ in range(60)) for _ in range(2)), footer]) for _ in range(60)]
    rows = drop_template_lines(documents([*enumerate(pages)])).collect()
    assert {r.doc_id: r.text for r in rows} == {k: t.removesuffix("\n" + footer) for k, t in enumerate(pages)}


def made_words(rng, count):
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(count)]


def test_notice_on_pages_with_few_own_words_goes(documents):
    rng = random.Random(1)
    notice = "\n".join(" ".join(made_words(rng, 20)) for _ in range(5))
    own = [" ".join(made_words(rng, 12)) for _ in range(60)]
    texts = [f"{line}\n{notice}" for line in own]
    assert expected(texts, 5) == own
    assert {r.doc_id: r.text for r in drop_template_lines(documents([*enumerate(texts)])).collect()} == dict(enumerate(own))


def test_short_edited_copies_keep_their_lines(documents):
    rng = random.Random(2)
    first, second = made_words(rng, 12), " ".join(made_words(rng, 12))
    texts = []
    for _ in range(60):
        at = rng.randrange(12)
        texts.append(" ".join([*first[:at], *made_words(rng, 1), *first[at + 1 :]]) + "\n" + second)
    assert expected(texts, 5) == texts
    assert drop_template_lines(documents([*enumerate(texts)])).filter("dropped_lines > 0").count() == 0


def test_empty_table(documents):
    assert drop_template_lines(documents([])).count() == 0
