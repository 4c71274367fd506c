"""Personal data against plain regular expressions, and identifiers learned from contexts.

All addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import random
import re

from orderlens.llm.personal_data import find_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
    return sum(x - 9 if x > 9 else x for x in doubled) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(x) <= 255 for x in value.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def expected(text):
    return [f"{kind}:{m.start()}:{m.end()}" for kind, form in PLAIN.items() for m in re.finditer(form, text or "") if valid(kind, m[0])]


def made_texts():
    rng = random.Random(9)
    parts = [
        "a.b@c.de", "a@b.c_x@d.ef", "@", "x@y", "1.2.3.4", "1.2.3.4.5.6.7.8", "256.1.1.1", "001.02.3.255", "4111 1111 1111 1111", "4111-1111-1111-1111",
        "4111111111111111", "41111111111111112", "4111  1111", "+1 (736) 555-2678", "+49 30 1234567 ", "+1", "+12345678901234567", "é", "😀", " ", ".", "-", "7", "word", "\n",
    ]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", ","]) for _ in range(rng.randrange(1, 9))) for _ in range(600)]
    return [*texts, None, "", "9" * 100_000, "a" * 200_000, "1 " * 50_000, "a." * 50_000 + "@b.c", "+" + "1-" * 20_000]


def test_fixed_forms_equal_plain_matches(documents):
    texts = made_texts()
    rows = find_personal_data(documents([*enumerate(texts), (None, "x@y.zz"), (3, texts[3])])).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        want = expected("x@y.zz" if row.doc_id is None else texts[row.doc_id])
        assert row.base_spans == ",".join(want)
        assert set(want) <= set(filter(None, row.spans.split(",")))
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(x.startswith(k + ":") for x in want) for k in PLAIN]


def test_contexts_reveal_unseen_identifiers(documents):
    known = [(k, f"Some text {'x' * k}. Call me at: +1 (555) 010-{2000 + k} today") for k in range(12)]
    others = [(20, "Call me at 555-010-9999 or so"), (21, "There were 1234567 people"), (22, "call me at home")]
    spans = {r.doc_id: r.spans for r in find_personal_data(documents(known + others)).collect()}
    assert spans[20] == "phone:11:23"
    assert spans[21] == spans[22] == ""


def test_contexts_reveal_addresses_of_other_forms(documents):
    known = [(100 + k, f"Some text {'x' * (k % 9)}. Please write to me at name{k}@mail{k}.example today") for k in range(100)]
    others = [(20, "You can write to me at anna_b@localhost."), (21, "or write to me at @handle77, thanks"), (22, "we met at 5 or 6")]
    # What the first context reveals makes a second one known, which reveals one more.
    chain = [(30 + k, f"so write to me at user{k}@intern and sign as user{k}@intern") for k in range(12)]
    spans = {r.doc_id: r.spans for r in find_personal_data(documents([*known, *others, *chain, (50, "they sign as chief@home")])).collect()}
    assert spans[20] == "email:23:39"
    assert spans[21] == "email:18:27"
    assert spans[22] == ""
    assert spans[50] == "email:13:23"


def test_many_matches_in_one_text(documents):
    text = " ".join(f"a{k}@b.cc" for k in range(20_000)) + " +49 30 1234567" * 5_000
    row = find_personal_data(documents([(1, text)])).first()
    assert row.base_spans == ",".join(expected(text))


def test_empty_table(documents):
    assert find_personal_data(documents([])).count() == 0
