"""Repairs of conversations against a search through all targets. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import json
import random
from functools import cache

from orderlens.llm import conversations

TURNS = "conv_id long, turn long, role string, text string, note string"


def cheapest(roles: str, faults: str) -> tuple[int, str]:
    """Least cost and first audit over all targets that are up to six turns longer than the conversation."""

    @cache
    def best(i: int, target: str) -> tuple[float, str]:
        if i == len(roles) and not target:
            return 0, ""
        options = []
        if i < len(roles):
            cost, audit = best(i + 1, target)
            options.append((cost + 4, "D" + audit))
            if target and faults[i] in "-t" and (roles[i] == target[0] or target[0] != "s"):
                cost, audit = best(i + 1, target[1:])
                same = roles[i] == target[0]
                options.append((cost + 3 * (not same) + 3 * (faults[i] == "t"), "RK"[same] + audit))
        if target and target[0] != "s":
            cost, audit = best(i, target[1:])
            options.append((cost + 3, "I" + audit))
        return min(options, default=(float("inf"), ""))

    pairs = ["ua" * k for k in range(len(roles) // 2 + 4)]
    return min(best(0, target) for target in [*pairs, *("s" + x for x in pairs[1:])])


def test_pieces_join_to_the_cheapest_repair():
    made = random.Random(7)
    for _ in range(1500):
        n = made.randint(0, 11)
        roles = "".join(made.choice("uasx") if made.random() < 0.4 else "ua"[i % 2] for i in range(n))
        faults = "".join(made.choices("-tbd", (8, 2, 1, 1), k=n))
        cuts = sorted({0, n, *(made.randint(0, n) for _ in range(made.randint(0, 3)))})
        parts = [json.loads(conversations.align_piece(roles[a:b], faults[a:b])) for a, b in zip(cuts, cuts[1:])]
        assert conversations.join_pieces(parts) == cheapest(roles, faults), (roles, faults, cuts)


def expected(rows):
    rows = [(r[1] is not None, r[1] or 0, r[2] or "", r[3] or "") for r in rows]
    rows.sort(key=lambda r: (*r[:3], hashlib.md5(f"{len(r[2])}:{r[2]}{r[3]}".encode()).digest()))
    seen, faults = set(), ""
    for _, _, role, text in rows:
        trimmed = text.rstrip(" \t\n\x0b\x0c\r")
        faults += "b" if not trimmed else "d" if (role, text) in seen else "-" if trimmed[-1] in ".!?" else "t"
        seen.add((role, text))
    roles = "".join(r[2][:1] if r[2][:1] in ("u", "a", "s") else "x" for r in rows)
    turns = {r[1] for r in rows if r[0]}
    cost, audit = cheapest(roles, faults)
    target = len(audit) - audit.count("D")
    lines, left = [], iter(rows)
    for edit in audit:
        row = (0, 0, "", "") if edit == "I" else next(left)
        if edit != "D":
            role = row[2] if edit == "K" else ("user", "assistant")[(len(lines) + target) % 2]
            lines.append(f"{role}:{row[3]}")
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(x) for x in "bdt"),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def test_faults_repairs_and_texts(spark):
    made = random.Random(3)
    talks = {
        0: [(0, "user", "Hello."), (1, "assistant", "Hello!")],
        1: [(None, "system", "Be kind."), (2, None, "Who?"), (2, "user", None), (7, "assistant", "Me. \n")],
        2: [(0, "user", "Same.")] * 5,
        3: [(0, "system", "Alone.")],
        4: [(None, None, None)],
        5: [(k, ("user", "assistant")[k % 2], f"Turn {k}{made.choice('..., ')}") for k in range(9) if k != 4],
    }
    rows = [(conv, *turn, "unused") for conv, turns in talks.items() for turn in turns]
    made.shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    audits = conversations.audit_conversations(turns)
    digests = conversations.digest_conversations(conversations.repair_conversations(turns, audits))
    found = {r.conv_id: tuple(r)[1:] for r in audits.join(digests, "conv_id", "left").collect()}
    empty = hashlib.sha256(b"").hexdigest()
    found = {k: (*v[:-1], v[-1] or empty) for k, v in found.items()}
    assert found == {conv: expected([(conv, *turn) for turn in turns]) for conv, turns in talks.items()}


def test_long_conversation_spans_pieces_and_tasks(spark):
    turns = spark.range(5000).selectExpr(
        "1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', if(id % 10 = 3, 3, id), '.') text"
    )
    found = conversations.audit_conversations(turns).collect()
    assert len(found) == 1 and found[0].gaps == 0 and found[0].duplicate == 499 and found[0].illegal == 0
    # Each repeated answer between two questions is deleted, and an empty one inserted in its place.
    assert found[0].cost == 499 * 7 and found[0].audit.count("D") == found[0].audit.count("I") == 499


def test_empty_table(spark):
    turns = spark.createDataFrame([], TURNS)
    audits = conversations.audit_conversations(turns)
    assert audits.collect() == [] and conversations.repair_conversations(turns, audits).collect() == []
