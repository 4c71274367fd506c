"""Repair of conversations whose turns were lost, repeated, cut short or given to the wrong speaker.

A well-formed conversation is an optional system turn, then user and assistant in alternation, ending
with the assistant. Each conversation's turns are aligned to such target strings by edit distance
(Wagner-Fischer, with Ukkonen's bands around the diagonal), over every length that can be cheapest.

Long conversations are cut into pieces of bounded length. A piece is aligned once for each speaker that
may be due before and after it, in parallel with all others; joining pieces only adds up costs.
"""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, groupby, islice
from operator import add, itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Costs of the edits. Keeping a turn is free; a truncated turn that is not deleted costs extra.
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
# Turns aligned at once.
PIECE = 64
_SPACE = " \t\n\x0b\x0c\r"
# Initials of neighbours in a well-formed conversation.
_NEIGHBOURS = {"su", "ua", "au"}

# What may be due at a point of a conversation: anything (``^``), the first user turn after the system
# turn (``s``), a user turn (``u``) or an assistant turn (``a``). Turns missing at the end, by what is due.
_MISSING = {"^": "", "u": "", "a": "I", "s": "II"}


# Alignment -----------------------------------------------------------------------------------------

def _band(roles: str, faults: str) -> tuple[int, int]:
    """How many targets fewer and more than turns a cheapest alignment of a piece can use.

    The incumbent keeps the better of the two alternations, gives other turns a new role, and mends
    both ends for less than 9. What an alignment costs beyond its unavoidable edits pays for its
    deletions and insertions.
    """
    kept = [(role, fault) for role, fault in zip(roles, faults, strict=True) if fault in "-t"]
    matching = sum(role == "ua"[k % 2] for k, (role, _) in enumerate(kept))
    reverse = sum(role == "au"[k % 2] for k, (role, _) in enumerate(kept))
    spare = REROLE * (len(kept) - max(matching, reverse)) + 9
    cut = sum(fault == "t" for _, fault in kept)
    # Deleting a truncated turn saves its extra cost.
    cheap = min(cut, spare // (DELETE - TRUNCATED))
    return len(roles) - len(kept) + cheap + (spare - cheap * (DELETE - TRUNCATED)) // DELETE, spare // INSERT


class _Alignment:
    """Edit distances between the ends of a piece and the ends of all targets before speaker ``due``.

    ``costs[i][r]`` is the least cost of turning turns ``i`` onward into the last ``r`` targets. Targets of
    all lengths end alike, so one table serves them all. Turns are inserted only before another turn of
    the piece, which gives every alignment one place in the next or this piece.
    """

    def __init__(self, roles: str, faults: str, due: str):
        self.roles, self.faults = roles, faults
        self.targets = "ua" if due == "u" else "au"  # by the parity of r
        fewer, more = _band(roles, faults)
        n = len(roles)
        self.costs: list[dict[int, float]] = [{} for _ in range(n)] + [{0: 0}]
        for i in range(n - 1, -1, -1):
            for r in range(max(0, n - i - fewer), n - i + more + 1):
                self.costs[i][r] = min(cost for _, cost, _, _ in self._edits(i, r))

    def _edits(self, i: int, r: int) -> Iterator[tuple[str, float, int, int]]:
        """The edits possible at (i, r) in order of their initials: initial, total cost, next i and r."""
        never = float("inf")
        yield "D", self.costs[i + 1].get(r, never) + DELETE, i + 1, r
        if r:
            yield "I", self.costs[i].get(r - 1, never) + INSERT, i, r - 1
            if self.faults[i] in "-t":
                same = self.roles[i] == self.targets[r % 2]
                cost = (0 if same else REROLE) + (TRUNCATED if self.faults[i] == "t" else 0)
                yield "K" if same else "R", self.costs[i + 1].get(r - 1, never) + cost, i + 1, r - 1

    def audit(self, i: int, r: int) -> str:
        """The cheapest edits from (i, r) on; of equally cheap ones, the first in the order of initials."""
        letters = []
        while i < len(self.roles):
            letter, _, i, r = next(x for x in self._edits(i, r) if x[1] == self.costs[i][r])
            letters.append(letter)
        return "".join(letters)

    def best(self, i: int, first: str) -> tuple[float, str]:
        """The cheapest alignment of turns ``i`` onward to a target that starts with ``first``."""
        lengths = [r for r in self.costs[i] if r and self.targets[r % 2] == first]
        least = min((self.costs[i][r] for r in lengths), default=float("inf"))
        return least, "" if least == float("inf") else min(self.audit(i, r) for r in lengths if self.costs[i][r] == least)


@lru_cache(maxsize=50_000)
def align_piece(roles: str, faults: str) -> str:
    """JSON list of the cheapest cost and edits of a piece for each speaker due before it and after it.

    ``roles`` holds the initial of each turn's role (``x`` for other roles), ``faults`` one of ``-btd``: none,
    blank, truncated, duplicate. Blank and duplicate turns are deleted.
    """
    n = len(roles)
    gone = (DELETE * n, "D" * n)
    found = {(due, due): [gone] for due in _MISSING}
    openings = [
        (i, DELETE * i + (TRUNCATED if faults[i] == "t" else 0)) for i in range(n) if roles[i] == "s" and faults[i] in "-t"
    ]
    found["^", "s"] = [(cost + DELETE * (n - i - 1), "D" * i + "K" + "D" * (n - i - 1)) for i, cost in openings]
    for due in "ua":
        table = _Alignment(roles, faults, due)
        after_system = table.best(0, "u")
        for start, options in (
            ("u", [after_system]),
            ("s", [after_system]),
            ("a", [table.best(0, "a")]),
            ("^", [after_system, *((cost + rest, "D" * i + "K" + audit) for i, cost in openings for rest, audit in [table.best(i + 1, "u")])]),
        ):
            found.setdefault((start, due), []).extend(options)
    return json.dumps([
        {"due": due, "next": after, "cost": best[0], "audit": best[1]}
        for (due, after), options in found.items()
        if options and (best := min(options))[0] < float("inf")
    ])


def join_pieces(outcomes: list[list[dict]]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a whole conversation, from its pieces in order."""
    left = {due: INSERT * len(missing) for due, missing in _MISSING.items()}
    ways = []
    for piece in reversed(outcomes):
        totals: dict[str, list] = {}
        for way in piece:
            if way["next"] in left:
                totals.setdefault(way["due"], []).append((way["cost"] + left[way["next"]], way["audit"], way["next"]))
        ways.append({due: min(options) for due, options in totals.items()})
        left = {due: best[0] for due, best in ways[-1].items()}
    due, audit = "^", []
    for way in reversed(ways):
        _, edits, due = way[due]
        audit.append(edits)
    return left["^"], "".join(audit) + _MISSING[due]


# Spark jobs ------------------------------------------------------------------------------------------

def _marked(turns: DataFrame, key: str) -> DataFrame:
    """Every turn with its own faults and a hash of its role and text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(F.col(key).alias("conversation"), F.col("turn").cast("long").alias("at"), role.alias("role"), text.alias("text"))
    trimmed = F.rtrim("text", F.lit(_SPACE))
    fault = F.when(trimmed == "", "b").when(F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "-").otherwise("t")
    content = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"))
    return rows.withColumn("fault", fault).withColumn("content", F.unhex(content))


def _by_conversation(frame: DataFrame, order: list[str], work: Callable[[Iterator[dict]], Iterator[tuple]], columns: dict[str, str]) -> DataFrame:
    """Pass the sorted rows of ``frame`` through ``work``, which adds ``columns`` to ``conversation``."""
    types = {"long": pa.int64(), "string": pa.string()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([first.schema.field("conversation"), *((name, types[kind]) for name, kind in columns.items())])
        found = work(row for batch in chain([first], batches) for row in batch.to_pylist())
        while rows := list(islice(found, 1000)):
            values = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(values, schema.types, strict=True)], schema=schema)

    kind = frame.schema["conversation"].dataType.simpleString()
    schema = ", ".join([f"conversation {kind}", *(f"{name} {kind}" for name, kind in columns.items())])
    return frame.sortWithinPartitions("conversation", *order).mapInArrow(run, schema)


def _pieces(rows: Iterator[dict]) -> Iterator[tuple]:
    """Cut the sorted turns of each conversation into pieces and align each."""
    number = TaskContext.get().partitionId() << 33
    for conversation, group in groupby(rows, itemgetter("conversation")):
        while turns := list(islice(group, PIECE)):
            # Further copies of a turn follow it as duplicates.
            roles = "".join(x["initial"] * x["copies"] for x in turns)
            faults = "".join(x["fault"] + ("b" if x["fault"] == "b" else "d") * (x["copies"] - 1) for x in turns)
            places = {x["at"] for x in turns} - {None}
            for i in range(0, len(roles), PIECE):
                part = roles[i : i + PIECE], faults[i : i + PIECE]
                number += 1
                yield conversation, number, *part, min(places, default=None), max(places, default=None), len(places), align_piece(*part)
                places = set()


def _summaries(pieces: Iterator[dict]) -> Iterator[tuple]:
    """Join the pieces of each conversation, which come in order."""
    for conversation, group in groupby(pieces, itemgetter("conversation")):
        first = last = None
        places, faults, illegal, before, outcomes = 0, Counter(), 0, "", []
        for piece in group:
            if piece["places"]:
                places += piece["places"] - (piece["first"] == last)
                first, last = piece["first"] if first is None else first, piece["last"]
            faults.update(piece["faults"])
            roles = before + piece["roles"]
            illegal += sum(pair not in _NEIGHBOURS for pair in map(add, roles, roles[1:]))
            before = roles[-1]
            outcomes.append(json.loads(piece["outcomes"]))
        gaps = 0 if first is None else last - first + 1 - places
        yield conversation, gaps, faults["b"], faults["d"], faults["t"], illegal, *join_pieces(outcomes)


def audit_conversations(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Faults of each conversation and its cheapest repair, one row for each value of ``key``.

    ``turns`` has ``turn`` (position), ``role`` and ``text``. Turns count in order of position, NULL first,
    then of role and a hash of the content. Each turn's first fault counts: ``blank`` (no text), ``duplicate`` (same role and
    text seen before in the conversation) or ``truncated`` (not ended by ``.``, ``!`` or ``?``). ``gaps`` are
    positions missing between the first and the last, ``illegal`` neighbours in an order that no well-formed
    conversation has. ``audit`` holds the initials of the cheapest edits in order: Keep, Rerole, Delete,
    Insert; of equally cheap ones the first in alphabetical order. ``cost`` is their cost.

    NULL roles and texts count as empty. Other columns are not read. Repeated rows are counted in each
    task before any shuffle.
    """
    marked = _marked(turns, key)
    same = ["conversation", "content"]
    copies = marked.groupBy(*same, "at", "role", "fault").agg(F.count("*").alias("copies"))
    firsts = marked.groupBy(*same).agg(F.min(F.struct("at")).alias("first")).select(*(F.col(x).alias(f"_{x}") for x in same), "first")
    joined = copies.join(firsts, F.col("conversation").eqNullSafe(F.col("_conversation")) & (F.col("content") == F.col("_content")))
    repeated = (F.col("fault") != "b") & ~F.struct("at").eqNullSafe(F.col("first"))
    initial = F.left("role", F.lit(1))
    order = ["conversation", "at", "role", "content"]
    rows = joined.select(
        *order, F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
        F.when(repeated, "d").otherwise(F.col("fault")).alias("fault"), "copies",
    )
    pieces = _by_conversation(rows.repartitionByRange(*order), order[1:], _pieces, {
        "number": "long", "roles": "string", "faults": "string", "first": "long", "last": "long", "places": "long",
        "outcomes": "string",
    })
    audits = _by_conversation(pieces.repartition("conversation"), ["number"], _summaries, {
        "gaps": "long", "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long", "cost": "long",
        "audit": "string",
    })
    return audits.withColumnRenamed("conversation", key)


def repair_conversations(turns: DataFrame, audits: DataFrame, key: str = "conv_id") -> DataFrame:
    """The repaired conversations: key, ``position`` from 0, ``role``, ``text`` and the ``edit`` of each turn.

    ``audits`` is the result of ``audit_conversations`` for the same turns. Inserted turns have an empty text.
    The turns of a conversation pass through one task in order, one at a time, led by their audit.
    """
    marked = _marked(turns, key).select("conversation", F.lit(1).alias("kind"), "at", "role", "content", "text")
    leads = audits.select(
        F.col(key).alias("conversation"), F.lit(0).alias("kind"), F.lit(None).cast("long").alias("at"),
        F.lit("").alias("role"), F.lit(b"").alias("content"), F.col("audit").alias("text"),
    )
    rows = leads.unionByName(marked).repartition("conversation")
    repaired = _by_conversation(rows, ["kind", "at", "role", "content"], _repaired, {
        "position": "long", "role": "string", "text": "string", "edit": "string",
    })
    return repaired.withColumnRenamed("conversation", key)


def _repaired(rows: Iterator[dict]) -> Iterator[tuple]:
    for conversation, group in groupby(rows, itemgetter("conversation")):
        audit = next(group)["text"]
        length = len(audit) - audit.count("D")
        position = 0
        for edit in audit:
            turn = {"role": None, "text": ""} if edit == "I" else next(group)
            if edit == "D":
                continue
            role = turn["role"] if edit == "K" else ("user", "assistant")[(position - length) % 2]
            yield conversation, position, role, turn["text"], edit
            position += 1


def digest_conversations(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """SHA-256 of each repaired conversation, written as ``role:text`` lines: key and ``repaired_sha256``."""
    rows = repaired.select(F.col(key).alias("conversation"), "position", "role", "text").repartition("conversation")
    digests = _by_conversation(rows, ["position"], _digests, {"repaired_sha256": "string"})
    return digests.withColumnRenamed("conversation", key)


def _digests(rows: Iterator[dict]) -> Iterator[tuple]:
    for conversation, group in groupby(rows, itemgetter("conversation")):
        digest = hashlib.sha256()
        for turn in group:
            digest.update(f"{chr(10) if turn['position'] else ''}{turn['role']}:{turn['text']}".encode())
        yield conversation, digest.hexdigest()
