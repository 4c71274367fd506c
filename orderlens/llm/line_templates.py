"""Removal of boilerplate lines by a log-template tree, in DataFrame functions only.

As in log parsing by a fixed-depth tree (He et al., 2017), a line goes down by its number of tokens and
by its leading tokens, in which tokens with digits count as one variable field; the fields behind them
are variable as well. The leaf is the line's template. Templates that recur across unrelated documents are
boilerplate, and their lines are dropped everywhere.

Copies of one document, edited or not, repeat its lines, which are no boilerplate for that. So a template
counts once for each group of copies. What tells copies from pages with the same footer is the rest of
the text, without the lines that recur: in copies there is none, or it consists of edited lines, whose words
are found in the recurring lines or in the rest of other copies; in pages it is new. It is compared by the
least hashes of its word sequences (Broder, 1997). The size of the rest does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.storage import write_shared

# Leading tokens that a template fixes at least: shorter lines are compared whole. Of longer lines the
# first half is fixed.
DEPTH = 8
# Unrelated documents that a template must occur in to be dropped.
MIN_DOCUMENTS = 5
# Hashes that stand for a text's own part, and how many of them copies have in common at least: a quarter,
# or this number where that is less.
SKETCH, COMMON = 64, 6


def with_template(lines: DataFrame) -> DataFrame:
    """``lines`` with ``template``, the leaf of the tree that ``line`` reaches; lines without tokens go.

    The steps are columns of their own, so that each is computed once for a line.
    """
    spaced = F.trim(F.regexp_replace("line", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "))
    masked = F.when(F.col("spaced").rlike("[0-9]"), F.regexp_replace("spaced", r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", "<*>"))
    spaces = F.length("masked") - F.length(F.replace("masked", F.lit(" "), F.lit("")))
    fixed = F.greatest(F.lit(DEPTH), F.ceil((F.col("spaces") + 1) / 2)).cast("int")
    leading = F.call_function("substring_index", F.col("masked"), F.lit(" "), fixed)
    steps = lines.withColumn("spaced", spaced).filter("spaced <> ''")
    steps = steps.withColumn("masked", F.coalesce(masked, "spaced")).withColumn("spaces", spaces)
    return steps.withColumn("template", F.xxhash64("spaces", leading)).drop("line", "spaced", "masked", "spaces")


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _word_hashes(text: str) -> Column:
    """Hashes of three words in a row of the column ``text``; of all words where there are fewer."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[\x09-\x0D\x20]+", " ")), " ")
    starts = lambda words: F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(1)))
    of = lambda words: F.transform(starts(words), lambda word, at: F.xxhash64(word, F.get(words, at + 1), F.get(words, at + 2)))
    # The one element of the outer list holds the words, so that they are split once.
    return F.when(F.trim(text) == "", F.array().cast("array<bigint>")).otherwise(F.flatten(F.transform(F.array(words), of)))


def _sketched(texts: DataFrame) -> DataFrame:
    """``texts`` with ``sketch``, the least distinct hashes of ``own``, and ``known``, all hashes of ``shown``."""
    hashed = texts.withColumns({"hashes": _word_hashes("own"), "known": _word_hashes("shown")})
    # Hashes are spread evenly, so a bound leaves about twice as many as needed to be sorted.
    bound = F.lit(-(2.0**63)) + F.lit(2.0**64) * F.least(F.lit(1.0), 2 * SKETCH / F.greatest(F.size("hashes"), F.lit(1)))
    hashed = hashed.withColumn("bound", bound)
    least = F.sort_array(F.array_distinct(F.filter("hashes", lambda x: x <= F.col("bound"))))
    return hashed.select("text_key", F.slice(least, 1, SKETCH).alias("sketch"), "known")


def _alike(common: str) -> Column:
    return F.col(common) >= F.least(F.lit(COMMON), F.ceil(F.col("hashes") / 4))


def _copy_groups(texts: DataFrame) -> DataFrame:
    """``text_key`` and ``copies``, the group of copies that each text with a new part of its own belongs to.

    ``texts`` has ``text_key``, ``own``, the text without recurring lines, and ``shown``, recurring lines of
    which each is given by one text. Texts that are not returned consist of recurring and edited lines.
    """
    sketches = _sketched(texts).groupBy("text_key").agg(F.first("sketch").alias("sketch"), F.first("known").alias("known"))
    sketches = write_shared(sketches, "own-sketches")
    hashes = sketches.select("text_key", F.size("sketch").alias("hashes"), F.explode("sketch").alias("hash"))
    known = sketches.select(F.explode("known").alias("hash")).distinct().withColumn("known", F.lit(1))
    edited = hashes.join(known, "hash", "left").groupBy("text_key", "hashes").agg(F.count("known").alias("known"))
    new = write_shared(edited.filter("2 * known < hashes").select("text_key"), "new-texts")
    hashes = hashes.join(new, "text_key", "left_semi")
    leaders = hashes.groupBy("hash").agg(F.min("text_key").alias("leader"), F.max("text_key").alias("last")).filter("leader < last")
    # Each text is compared with the first one that has a hash of it.
    met = hashes.join(leaders.drop("last"), "hash").groupBy("text_key", "hashes", "leader").agg(F.count("*").alias("common"))
    met = write_shared(met, "own-meetings")
    links = met.filter(_alike("common") & (F.col("text_key") != F.col("leader"))).select(F.col("text_key").alias("a"), F.col("leader").alias("b"))
    groups = connected_components(links)
    # A text that is edited too much to be like one copy is still like all copies together.
    joined = met.join(groups, met["leader"] == groups["node"]).groupBy("text_key", "hashes", "component").agg(F.sum("common").alias("common"))
    joined = joined.filter(F.col("common") * 4 >= F.col("hashes"))
    groups = connected_components(links.union(joined.select("text_key", "component")))
    return new.join(groups, new["text_key"] == groups["node"], "left").select("text_key", F.coalesce("component", "text_key").alias("copies"))


def drop_template_lines(docs: DataFrame, text: str = "text", min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` without the lines whose template recurs in ``min_documents`` unrelated documents or more.

    All rows and columns stay; ``text`` has the other lines in their order and ``dropped_lines`` their
    number is added (in place of a column of that name). A NULL text stays NULL, and a text of boilerplate alone becomes empty. Blank lines
    are never dropped. An empty table gives an empty result.
    """
    # What is dropped from a text depends on nothing but the text, so its hash is the key: rows with
    # NULL or repeated keys need no care, and copies are looked up once.
    keyed = docs.select(F.col(text).alias("text")).filter(F.length("text") > 0)
    keyed = keyed.select("text", F.xxhash64("text").alias("text_key"), F.length("text").alias("size"))
    lines = keyed.select("text_key", "size", F.posexplode(_lines(F.col("text"))).alias("line_no", "line"))
    lines = write_shared(with_template(lines), "line-templates")
    templates = lines.groupBy("template").agg(F.count_distinct("text_key").alias("texts"), F.min(F.struct("text_key", "line_no")).alias("first"))
    recurring = lines.join(templates.filter(F.col("texts") >= min_documents).drop("texts"), "template")
    first = F.struct("text_key", "line_no") == F.col("first")
    recurring = write_shared(recurring.withColumn("first", first).distinct(), "recurring-lines")
    held = recurring.groupBy("text_key", "size").agg(
        F.collect_set("line_no").alias("held"), F.collect_set(F.when(F.col("first"), F.col("line_no"))).alias("first")
    )
    part = lambda chosen: F.array_join(F.filter(_lines(F.col("text")), chosen), "\n")
    own, shown = part(lambda _, at: ~F.array_contains("held", at)), part(lambda _, at: F.array_contains("first", at))
    groups = _copy_groups(keyed.join(held, ["text_key", "size"]).select("text_key", own.alias("own"), shown.alias("shown")))
    unrelated = recurring.join(groups, "text_key").groupBy("template").agg(F.count_distinct("copies").alias("documents"))
    dropped = (
        recurring.join(unrelated.filter(F.col("documents") >= min_documents), "template", "left_semi")
        .groupBy("text_key", "size").agg(F.collect_set("line_no").alias("dropped"))
    )
    row = docs.select(F.struct("*").alias("row"), F.xxhash64(text).alias("text_key"), F.length(text).alias("size"))
    whole = F.col("row")[text]
    others = F.array_join(F.filter(_lines(whole), lambda _, at: ~F.array_contains("dropped", at)), "\n")
    columns = {c: F.col("row")[c] for c in docs.columns}
    columns |= {text: F.when(F.col("dropped").isNull(), whole).otherwise(others), "dropped_lines": F.coalesce(F.size("dropped"), F.lit(0))}
    return row.join(dropped, ["text_key", "size"], "left").select(*(value.alias(name) for name, value in columns.items()))
