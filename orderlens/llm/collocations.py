"""Phrases whose words occur together more often than their parts lead one to expect.

All counts come from one stream of word triples, sorted by their beginning: equal triples, pairs and words
are neighbours there, so adding up neighbours counts phrases of every length in one pass. The frequent
phrases are then merged, in order of their beginnings and of their ends, with the counts of their parts
and of the longer phrases around them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.pieces import by_bytes
from orderlens.llm.storage import write_shared

# ASCII capitals as small letters, ends of pieces as commas, tabs as spaces.
_ENDS = b".,;:!?\n\x0b\x0c\r"
_WORDS = bytes(44 if x in _ENDS else 32 if x == 9 else x + 32 if 65 <= x <= 90 else x for x in range(256))
# Text split at once, in bytes.
_PART = 12 << 20
# Three word numbers fit in 63 bits.
_BITS = 21

_GAP = re.compile(rb"[ \t.,;:!?\n\x0b\x0c\r]")


def _tokens(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text and a comma for each end of a piece, in lists of bounded size."""
    start = 0
    while start < len(text):
        gap = _GAP.search(text, start + _PART)
        end = gap.end() if gap else len(text)
        yield text[start:end].translate(_WORDS).replace(b",", b" , ").split()
        start = end


def _triples(tokens: list[bytes]) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Distinct triples of following words, with their number: first two words, third word, count.

    A triple starts at every word that has two tokens behind it, and is shorter at the end of a piece.
    """
    numbers = {b",": 0}
    at = np.array([numbers.setdefault(x, len(numbers)) for x in tokens], np.int64)
    if len(numbers) > 1 << _BITS:
        half = len(tokens) // 2
        return tuple(pa.concat_arrays(x) for x in zip(_triples(tokens[: half + 2]), _triples(tokens[half:]), strict=True))
    first, second, third = at[:-2], at[1:-1], at[2:]
    codes = first << 2 * _BITS | second << _BITS | np.where(second > 0, third, 0)
    codes, counts = np.unique(codes[first > 0], return_counts=True)
    words = pa.array([b"", *list(numbers)[1:]], pa.binary())
    spaced = pa.array([b"", *(b" " + x for x in list(numbers)[1:])], pa.binary())
    parts = [codes >> 2 * _BITS, codes >> _BITS & (1 << _BITS) - 1, codes & (1 << _BITS) - 1]
    pairs = pc.binary_join_element_wise(words.take(parts[0]), spaced.take(parts[1]), b"")
    return pairs.cast(pa.string()), words.take(parts[2]).cast(pa.string()), pa.array(counts, pa.int64())


def _count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Triples of each batch of texts by language, each with its number in the batch."""
    for batch in by_bytes(batches, "text", _PART):
        texts: dict[str, list[bytes]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            texts.setdefault(lang, []).append(text)
        for lang, held in texts.items():
            behind: list[bytes] = []
            for tokens in _tokens(b",".join([*held, b",", b""])):
                pairs, thirds, counts = _triples(behind + tokens)
                behind = (behind + tokens)[-2:]
                yield pa.RecordBatch.from_pydict({"lang": pa.repeat(lang, len(pairs)), "pair": pairs, "third": thirds, "count": counts})


def _add_neighbours(rows: pa.Table) -> pa.Table:
    """Rows with equal neighbours as one, their column ``count`` added up."""
    if len(rows) < 2:
        return rows
    changed = np.zeros(len(rows) - 1, bool)
    for name in rows.column_names[:-1]:
        column = rows.column(name)
        changed |= pc.not_equal(column[1:], column[:-1]).to_numpy()
    starts = np.concatenate([[0], np.flatnonzero(changed) + 1])
    totals = np.add.reduceat(rows.column("count").to_numpy(), starts)
    return rows.take(starts).set_column(len(rows.column_names) - 1, "count", pa.array(totals))


def _count_phrases(min_count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of triples, pairs and words from a stream of triples sorted by pair, language and third word.

    A word's pairs are spread over tasks, so its counts are parts to be added up.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last triple and pair of a batch can go on in the next one.
        held: dict[int, pa.Table] = {}
        for batch in chain(batches, [None]):
            for words, names in ((3, ["lang", "pair", "third"]), (2, ["lang", "pair"])):
                rows = [held[words]] if words in held else []
                if batch is not None:
                    rows.append(pa.Table.from_batches([batch]).select([*names, "count"]))
                if not rows:
                    continue
                totals = _add_neighbours(pa.concat_tables(rows).combine_chunks())
                if batch is not None:
                    held[words], totals = totals.slice(len(totals) - 1), totals.slice(0, len(totals) - 1)
                if words == 2:
                    first = pc.list_element(pc.split_pattern(totals.column("pair"), " ", max_splits=1), 0)
                    single = _add_neighbours(pa.table({"lang": totals.column("lang"), "phrase": first, "count": totals.column("count")}))
                    yield from _counted(single, 1)
                    totals = totals.filter(pc.match_substring(totals.column("pair"), " ")).rename_columns(["lang", "phrase", "count"])
                else:
                    totals = totals.filter(pc.not_equal(totals.column("third"), ""))
                    phrase = pc.binary_join_element_wise(totals.column("pair"), totals.column("third"), " ")
                    totals = pa.table({"lang": totals.column("lang"), "phrase": phrase, "count": totals.column("count")})
                yield from _counted(totals.filter(pc.greater_equal(totals.column("count"), min_count)), words)

    return count


def _counted(rows: pa.Table, words: int) -> list[pa.RecordBatch]:
    return rows.append_column("words", pa.repeat(words, len(rows))).combine_chunks().to_batches()


def phrase_counts(docs: DataFrame, min_count: int, text: str = "text", lang: str = "lang") -> DataFrame:
    """Words and frequent phrases of two and three words: ``lang``, ``phrase``, ``count`` and ``words``.

    Triples are added up in each batch of texts before they are sorted, so the most common ones reach the
    sort as a few rows.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    stream = texts.mapInArrow(_count_triples, "lang string, pair string, third string, count long")
    in_order = stream.repartition("lang", "pair").sortWithinPartitions("pair", "lang", "third")
    parts = in_order.mapInArrow(_count_phrases(min_count), "lang string, phrase string, count long, words long")
    return parts.groupBy("lang", "words", "phrase").agg(F.sum("count").alias("count"))


def _scored(phrases: DataFrame) -> DataFrame:
    """Add ``score``: millionths of ``a`` squared over ``l`` times ``r``, rounded down.

    Products take up to 38 digits, which holds for phrases that occur up to 10 ** 15 times.
    """
    a, l, r = (f"cast({x} as decimal(15,0))" for x in "alr")
    return phrases.withColumn("score", F.expr(f"(cast(1000000 as decimal(7,0)) * {a} * {a}) div ({l} * {r})"))


def mine_collocations(
    docs: DataFrame, min_count: int = 10, absorbed: int = 50, top: int = 2000, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """The ``top`` phrases of two or three words of each language, by how often their parts occur together.

    Texts are taken in small ASCII letters and cut at ``.,;:!?`` and line breaks; words are what spaces and
    tabs separate. A phrase that occurs ``a`` times, ``min_count`` at least, is cut in two where its score is
    least (of equal scores, at the first place): ``a`` squared over the product of the parts' counts ``l`` and
    ``r``, in millionths. A phrase is left out where a longer one around it has at least ``absorbed`` percent of
    its count. Returns ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and
    ``score``, by score, then count, both descending, then phrase. A NULL language counts as ``und``, a NULL text
    as empty. Repeated rows count as often as they occur. Other columns are not read.
    """
    counts = write_shared(phrase_counts(docs, min_count, text, lang), "phrase-counts")
    words, two, three = (counts.filter(f"words = {x}") for x in (1, 2, 3))
    size = words.groupBy("lang").agg(F.sum("count").alias("n"))
    # Pairs with the counts of their words, merged in order of their beginnings, then of their ends.
    pairs = (
        two.selectExpr("lang", "phrase", "count a", "substring_index(phrase, ' ', 1) head", "substring_index(phrase, ' ', -1) tail")
        .join(words.selectExpr("lang", "phrase head", "count l").hint("merge"), ["lang", "head"])
        .join(words.selectExpr("lang", "phrase tail", "count r").hint("merge"), ["lang", "tail"])
        .select("lang", "phrase", "a", "l", "r")
    )
    # Triples with the counts of their first and last pair, and of the words beside these.
    triples = (
        three.selectExpr("lang", "phrase", "count a", "substring_index(phrase, ' ', 2) head", "substring_index(phrase, ' ', -2) tail")
        .join(pairs.selectExpr("lang", "phrase head", "l first_word", "a first_pair").hint("merge"), ["lang", "head"])
        .join(pairs.selectExpr("lang", "phrase tail", "a last_pair", "r last_word").hint("merge"), ["lang", "tail"])
    )
    cuts = [
        _scored(triples.selectExpr("lang", "phrase", "a", f"{k} cut", f"{l} l", f"{r} r"))
        for k, l, r in ((1, "first_word", "last_pair"), (2, "first_pair", "last_word"))
    ]
    cut = cuts[0].unionByName(cuts[1]).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    longer = three.selectExpr("lang", "explode(array(substring_index(phrase, ' ', 2), substring_index(phrase, ' ', -2))) phrase", "count")
    longer = longer.groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    free = pairs.join(longer.hint("merge"), ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < absorbed * F.col("a"), F.lit(True)))
    found = _scored(free.drop("longer")).unionByName(cut.selectExpr("lang", "phrase", "a", "best.l l", "best.r r", "best.score score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.join(size, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
