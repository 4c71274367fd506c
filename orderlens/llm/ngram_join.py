"""Jaccard similarity join of documents on word n-grams, by count vectors.

Comparing every two documents is out of the question, so pairs are found in two exact steps.

*Cells.* The groups that shingles hash into are dealt over blocks. Two sets that are similar enough
differ in at most ``r`` shingles, so with more than ``r`` blocks some block is the same in both. Only
documents that share such a block (a cell) can be linked. How many blocks there are depends on the size
of the sets; a set takes part with the block counts of its own size class and of the next.

*Tree.* The documents of a cell, in groups of bounded size, are indexed by their count vectors in an
R-tree (``count_tree``), which bounds the overlap of pairs; pairs that survive are verified. A pair may
meet in several groups and counts in the first of them. Links are counted where they are found, and only
those that connect new documents are returned as rows.

Documents with equal sets are one node throughout, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.count_tree import Forest, similar_pairs
from orderlens.llm.storage import write_shared
from orderlens.llm.word_hashes import mix, text_shingles

# Size of the groups that one task compares: shingles, with so many added for each document.
GROUP_SHINGLES, DOCUMENT_SHINGLES = 1_000_000, 500


class Cells:
    """The cells of a shingle set for similarities of ``percent`` / 100 or more."""

    def __init__(self, percent: int):
        self.percent = percent
        self.starts = [1, 2]  # the least size of each class; similar sets are at most one class apart

    def _class_of(self, size: int) -> int:
        while self.starts[-3:][0] <= size or len(self.starts) < 4:
            self.starts.append(self.starts[-1] * 100 // self.percent + 1)
        return int(np.searchsorted(self.starts, size, "right")) - 1

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """Keys of the blocks of ``shingles``, the same for equal blocks of other sets."""
        if not len(shingles):
            return np.zeros(0, np.int64)
        own, keys = self._class_of(len(shingles)), []
        for level in (own, own + 1):
            differing = 2 * (self.starts[level + 1] - 1) * (100 - self.percent) // (100 + self.percent)
            # With spare blocks, two similar sets share more than ``spare`` blocks. So each set can leave
            # out its ``spare`` least telling ones, those with the fewest shingles.
            spare = differing // 4
            blocks = differing + 1 + spare
            at = ((shingles & np.uint64(0xFFFFFFFF)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
            sums = np.zeros(blocks, np.uint64)
            np.add.at(sums, at, mix(shingles))
            telling = np.lexsort((sums, np.bincount(at, minlength=blocks)))[spare:]
            keys.append(mix(sums[telling] + mix((np.uint64(level) << np.uint64(32)) + telling.astype(np.uint64))))
        return np.concatenate(keys).view(np.int64)


def _set_id(shingles: np.ndarray) -> int:
    """One hash for the whole set."""
    total = np.atleast_1d(mix(shingles).sum(dtype=np.uint64)) + np.uint64(len(shingles))
    return int(mix(total).view(np.int64)[0])


def _shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """``id``, ``set_id`` and ``n_shingles`` of each document."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes = [], []
            for _, sets in text_shingles(batch.column("text"), words):
                ids += [_set_id(s) for s in sets]
                sizes += [len(s) for s in sets]
            columns = [batch.column("id"), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "set_id", "n_shingles"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(hashed, f"id {kind}, set_id long, n_shingles long")


def _cell_members(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``cell`` and ``set_id`` for each cell of each document."""

    def celled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = Cells(percent)
        for batch in batches:
            for _, sets in text_shingles(batch.column("text"), words):
                keys = [cells.of(s) for s in sets]
                ids = np.repeat([_set_id(s) for s in sets], [len(k) for k in keys])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(ids.astype(np.int64))], ["cell", "set_id"])

    return docs.select("text").mapInArrow(celled, "cell long, set_id long")


def _earlier(homes: list[list[int]], home: int) -> np.ndarray:
    """For each set, bits for the groups before ``home`` that it is in."""
    places = {x: k for k, x in enumerate(sorted({x for own in homes for x in own if x < home}))}
    bits = np.zeros((len(homes), len(places) // 64 + 1), np.uint64)
    for k, own in enumerate(homes):
        for at in (places[x] for x in own if x < home):
            bits[k, at // 64] |= np.uint64(1 << at % 64)
    return bits


def _links(docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs of set ids, ``a`` and ``b``, that connect all similar sets, and the number of links.

    Rows with ``a`` = ``b`` say in ``links`` how many documents with other sets the set is linked with.
    """
    members = _cell_members(docs, words, percent)
    shared = members.groupBy("cell").agg(F.min("set_id").alias("leader"), F.max("set_id").alias("other")).filter("leader < other")
    # Sets that share a cell share its leader, and are compared in that leader's group.
    grouped = write_shared(members.join(shared, "cell").select("leader", "set_id").distinct(), "join-groups")
    texts = sets.groupBy("set_id").agg(F.min(F.xxhash64("id")).alias("row_key"), F.first("n_shingles").alias("n_shingles"), F.count("*").alias("copies"))
    weighed = grouped.join(texts, "set_id").withColumn("weight", F.col("n_shingles") + DOCUMENT_SHINGLES)
    totals = weighed.groupBy("leader").agg(F.ceil(F.sum("weight") / GROUP_SHINGLES).cast("int").alias("parts"), F.sum("weight").alias("total"))
    small = totals.filter("parts = 1").agg(F.coalesce(F.ceil(2 * F.sum("total") / GROUP_SHINGLES), F.lit(1))).first()[0]
    part = F.pmod(F.xxhash64("set_id"), "parts").cast("int")
    # Small groups are put together. A large group is cut into parts, and every two parts meet in a task.
    with_part = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(F.least(part, other).alias("i"), F.greatest(part, other).alias("j")))
    dealt = weighed.join(totals.drop("total"), "leader").select(
        "set_id", "row_key", "copies", part.alias("part"), "parts", "leader", F.explode(with_part).alias("pair")
    )
    unit = F.when(F.col("parts") == 1, F.struct(F.pmod("leader", F.lit(small)).alias("group"), F.lit(-1).alias("i"), F.lit(-1).alias("j")))
    unit = unit.otherwise(F.struct(F.col("leader").alias("group"), "pair.i", "pair.j"))
    # The groups that each set is in tell where a pair has met before.
    homes = dealt.groupBy("set_id").agg(F.collect_set(F.when(F.col("parts") == 1, F.pmod("leader", F.lit(small))).otherwise(F.col("leader"))).alias("homes"))
    dealt = dealt.select("set_id", "row_key", "copies", unit.alias("unit"), (F.col("pair.i") != F.col("pair.j")).alias("across"), (F.col("part") == F.col("pair.j")).alias("right")).distinct().join(homes, "set_id")

    def compared(table: pa.Table) -> pa.Table:
        table = table.sort_by("right").combine_chunks()
        hashed = [s for chunk in table["text"].chunks for _, some in text_shingles(chunk, words) for s in some]
        ids, across = table["set_id"].to_pylist(), table["across"][0].as_py()
        # Where a key stands for several texts, only the text meant has the set's hash.
        first = {own: k for k, own in reversed([*enumerate(ids)]) if _set_id(hashed[k]) == own}
        rows = sorted(first.values())
        split = sum(not x for x in table["right"].take(rows).to_pylist()) if across else None
        copies, homes = table["copies"].to_numpy()[rows], table["homes"].take(rows).to_pylist()
        forest, links = Forest(len(rows)), np.zeros(len(rows), np.int64)
        for x, others in similar_pairs([hashed[k] for k in rows], percent, split, _earlier(homes, table["unit"][0].as_py()["group"])):
            links[x] += copies[others].sum()
            links[others] += copies[x]
            forest.add(x, others)
        own = np.array([ids[k] for k in rows], np.int64)
        a, b = np.array(forest.links, np.int64).reshape(-1, 2).T
        linked = np.flatnonzero(links)
        columns = [np.concatenate(x) for x in ((own[a], own[linked]), (own[b], own[linked]), (np.zeros(len(a), np.int64), links[linked]))]
        return pa.table(dict(zip(("a", "b", "links"), columns, strict=True)))

    rows = docs.select(F.xxhash64("id").alias("row_key"), "text")
    chosen = dealt.join(rows, "row_key").select("unit", "set_id", "text", "copies", "homes", "across", "right")
    return write_shared(chosen.groupBy("unit").applyInArrow(compared, "a long, b long, links long"), "join-links")


def similar_documents(
    docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The group of similar documents that each document belongs to, one row per row of ``docs``.

    A document's set holds its distinct shingles of ``words`` words (``word_hashes`` says what a word
    is); a text of fewer words is one shingle. Two documents are linked when 100 * intersection >=
    ``percent`` * union. Returns the key, ``n_shingles`` (size of the set), ``component_id`` (the
    smallest key that can be reached over links, its own included), ``set_id`` (equal for documents
    with equal sets) and ``n_links`` (how many other documents it is linked with, copies included). A document without words is linked with nothing. NULL keys are linked like others
    but name a component only if it has no other key. Other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    sets = write_shared(_shingle_sets(rows, words), "shingle-sets")
    filled = sets.filter("n_shingles > 0")
    links = _links(rows, filled, words, percent)
    components = connected_components(links)
    others = links.filter("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("others"))
    least = filled.groupBy(F.col("set_id").alias("node")).agg(F.min("id").alias("least"), F.count("*").alias("copies")).join(others, "node", "left")
    rooted = least.join(components, "node", "left").withColumn("root", F.coalesce("component", "node"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(named, "root").select(F.col("node").alias("set_id"), "component_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    return sets.join(named, "set_id", "left").select(
        F.col("id").alias(key),
        "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
        "set_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )


def drop_similar_documents(
    docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` with one document of each group of similar ones: that with the smallest key.

    Documents without words all stay. Where rows repeat a key with its text, one of them stays.
    """
    # The text's hash tells rows apart that share a key, and NULL keys from each other.
    keys = docs.withColumn("id", F.struct(F.col(key).isNull().alias("last"), F.col(key).alias("key"), F.xxhash64(text).alias("text")))
    groups = similar_documents(keys.select("id", F.col(text).alias("text")), words, percent, "id", "text")
    kept = groups.filter(F.col("id") == F.col("component_id")).groupBy("id").agg(F.count("*").alias("rows"))
    kept = write_shared(kept.select("id.key", F.col("id.text").alias("text"), "rows"), "kept-documents")
    same = docs[key].eqNullSafe(kept["key"]) & (F.xxhash64(docs[text]) == kept["text"])
    result = docs.join(kept, same, "left_semi")
    # Without repeated rows there is nothing to drop, which saves moving all texts.
    return result if kept.filter("rows > 1").isEmpty() else result.dropDuplicates([key, text])
