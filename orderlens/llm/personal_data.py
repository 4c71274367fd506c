"""Personal data in texts: fixed forms, and identifiers learned from their contexts, in DataFrame functions.

E-mail addresses, IP addresses, card and phone numbers have forms that can be matched. They are the
seeds of a bootstrap (after Riloff and Jones, 1999): the words before them are patterns, patterns point
to further identifiers, and these support patterns in turn. Scores pass over this graph of patterns and
instances until no score changes; what only trusted patterns introduce is personal data as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import write_shared

# Each form finds the leftmost longest matches that do not overlap. Lookbehinds start a match only where a
# run of its characters starts (or the match before ended), and possessive quantifiers never step back:
# the matches are the same, but very long runs take linear time.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # Whole runs of 16 to 19 digits with single spaces or hyphens between them.
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = list(FORMS)
# Tokens that could be an identifier: those with a digit or @.
_CANDIDATE = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
# Marks that end a sentence or a bracket are no part of an identifier.
_CLOSING = r"(?<![.,;:!?)\]}>\"'])[.,;:!?)\]}>\"']++$"
# A pattern is trusted from this share of known instances, and with so many different ones.
TRUST, SUPPORT = 0.8, 4
# Scores are whole thousandths, so that they settle after finitely many rounds.
_FULL = 1000
# Matches whose positions are added up in one go.
_BLOCK = 128


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of ``value`` pass the Luhn check."""
    digits = F.reverse(_digits(value))

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, at, F.lit(1)).cast("int")
        doubled = F.when(at % 2 == 0, digit * 2).otherwise(digit)
        return total + F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return passes_luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _matches(text: Column, pattern: str) -> Column:
    """Every match of ``pattern`` with ``start`` and ``stop`` in code points, and the text ``before`` it.

    Positions are summed in blocks, and the blocks' lengths after that: a list that grows by one match at a
    time is copied at each, which would take too long for texts with many thousands.
    """
    match = "struct<start:int,stop:int,value:string,before:string>"

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        stop = start + F.length(pair["value"])
        found = F.struct(start.alias("start"), stop.alias("stop"), pair["value"].alias("value"), pair["gap"].alias("before"))
        return F.struct(stop.alias("at"), F.concat(state["out"], F.array(found)).alias("out"))

    def block_places(pairs: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / _BLOCK).cast("int"))
        first = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{match}>").alias("out"))
        return F.transform(blocks, lambda b: F.aggregate(F.slice(pairs, b * _BLOCK + 1, F.lit(_BLOCK)), first, step))

    def moved(blocks: Column) -> Column:
        first = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("out"))
        add = lambda state, block: F.struct((state["at"] + block["at"]).alias("at"), F.concat(state["out"], F.array(state["at"])).alias("out"))
        move = lambda m, by: F.struct((m["start"] + by).alias("start"), (m["stop"] + by).alias("stop"), m["value"], m["before"])
        starts = F.aggregate(blocks, first, add, lambda state: state["out"])
        return F.flatten(F.zip_with(blocks, starts, lambda block, by: F.transform(block["out"], lambda m: move(m, by))))

    def placed(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        pairs = F.zip_with(found, gaps, lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
        some = _with(_with(pairs, block_places), moved)
        return F.when(F.size(found) > 0, some).otherwise(F.array().cast(f"array<{match}>"))

    return _with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def _base_matches(text: Column) -> Column:
    """All valid matches of the fixed forms, by kind and start."""

    def of(kind: str, order: int) -> Column:
        valid = F.filter(_matches(text, FORMS[kind]), lambda m: _valid(kind, m["value"]))
        return F.transform(valid, lambda m: F.struct(F.lit(order).alias("kind"), m["start"], m["stop"], m["value"], m["before"]))

    # A text without a digit or @ has no match of any form, which one short look tells.
    return F.when(text.rlike("[0-9@]"), F.concat(*(of(kind, k) for k, kind in enumerate(KINDS)))).otherwise(F.array())


def _context(before: Column) -> Column:
    """The two words before a match, without case and marks; NULL where there are fewer."""
    words = F.split(F.trim(F.regexp_replace(F.lower(before), r"[^\p{L}]+", " ")), " ")
    return F.when(F.size(words) >= 2, F.concat_ws(" ", F.slice(words, -2, 2)))


def _written(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")


def learned_identifiers(mentions: DataFrame) -> DataFrame:
    """Identifiers that trusted contexts introduce: ``context``, ``value`` and ``kind``.

    ``mentions`` has ``context``, ``value`` and ``kind``, the last NULL for a value of no fixed form. Each
    pattern's score for a kind is the mean score of its different values; each unknown value's score is
    the best of its patterns'. A value's score counts only where its patterns are trusted.
    """
    edges = write_shared(mentions.filter("context IS NOT NULL").groupBy("context", "value").agg(F.min("kind").alias("kind")), "pattern-edges")
    sizes = edges.groupBy("context").agg(F.count("*").alias("values"))
    seeds = edges.filter("kind IS NOT NULL").select("value", "kind", F.lit(_FULL).cast("long").alias("score")).distinct()
    unknown = edges.filter("kind IS NULL").select("context", "value")
    scores, total = seeds, None
    while True:
        support = edges.select("context", "value").join(scores, "value").groupBy("context", "kind").agg(F.sum("score").alias("known"), F.count("*").alias("support"))
        patterns = support.join(sizes, "context").withColumn("trust", F.floor(F.col("known") / F.col("values")))
        patterns = patterns.filter((F.col("trust") >= TRUST * _FULL) & (F.col("support") >= SUPPORT)).select("context", "kind", "trust")
        found = write_shared(unknown.join(patterns, "context"), "learned-identifiers")
        learned = found.groupBy("value", "kind").agg(F.max("trust").alias("score"))
        # Scores only rise from round to round, so an equal sum means equal scores.
        before, total = total, learned.agg(F.coalesce(F.sum("score"), F.lit(0))).first()[0]
        if total in (0, before):
            return found.select("context", "value", "kind").distinct()
        scores = seeds.union(learned).groupBy("value", "kind").agg(F.max("score").alias("score"))


def _apart(mentions: DataFrame) -> DataFrame:
    """``mentions`` without the tokens that overlap a match of a fixed form in the same text."""
    of_text = Window.partitionBy("text_key", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fixed = lambda column: F.when(F.col("kind").isNotNull(), F.col(column))
    reached = F.max(fixed("stop")).over(of_text.orderBy("start", F.col("kind").isNull()))
    # In reverse order, so that this window grows by a row at a time too.
    following = F.min(fixed("start")).over(of_text.orderBy(F.desc("start"), F.col("kind").isNull()))
    marked = mentions.withColumns({"reached": reached, "following": following})
    overlaps = (F.coalesce("reached", F.lit(0)) > F.col("start")) | F.coalesce(F.col("following") < F.col("stop"), F.lit(False))
    return marked.filter(F.col("kind").isNotNull() | ~overlaps).drop("reached", "following")


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data in each whole text, one row per row of ``docs``.

    Returns the key, the number of matches of each fixed form (``n_email``, ``n_ip``, ``n_card``,
    ``n_phone``), ``base_spans`` (these matches) and ``spans`` (with the learned identifiers that overlap
    none of them). A span is written kind:start:stop in code points, stop exclusive; spans are ordered by
    kind, then start, and joined by commas. A NULL or empty text has none. Other columns are not read.
    """
    texts = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # Spans depend on the text alone, so learned ones are found by its hash, whatever the keys are.
    base = texts.withColumn("base", _base_matches(F.col("text"))).select(
        "id", F.xxhash64("text").alias("text_key"), F.length("text").alias("size"),
        F.transform("base", lambda s: F.struct(s["kind"], s["start"], s["stop"])).alias("base"),
    )
    numbered = texts.filter(F.col("text").rlike("[0-9@]")).select("text", F.xxhash64("text").alias("text_key"), F.length("text").alias("size"))
    numbered = numbered.withColumn("base", _base_matches(F.col("text")))
    others = F.transform(
        _matches(F.col("text"), _CANDIDATE),
        lambda m: _with(F.regexp_replace(m["value"], _CLOSING, ""), lambda value: F.struct(
            F.lit(None).cast("int").alias("kind"), m["start"], (m["start"] + F.length(value)).alias("stop"), value.alias("value"), m["before"],
        )),
    )
    mentions = numbered.select("text_key", "size", F.explode(F.concat("base", others)).alias("m"))
    mentions = mentions.select("text_key", "size", "m.kind", "m.start", "m.stop", "m.value", _context(F.col("m.before")).alias("context"))
    mentions = write_shared(_apart(mentions.distinct()), "identifier-mentions")
    learned = (
        mentions.filter("kind IS NULL").drop("kind").join(learned_identifiers(mentions), ["context", "value"])
        .groupBy("text_key", "size", "start", "stop").agg(F.min("kind").alias("kind"))
        .groupBy("text_key", "size").agg(F.collect_list(F.struct("kind", "start", "stop")).alias("learned"))
    )
    every = F.when(F.col("learned").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "learned")))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return base.join(learned, ["text_key", "size"], "left").select(
        F.col("id").alias(key), *counts, _written(F.col("base")).alias("base_spans"), _written(every).alias("spans")
    )
