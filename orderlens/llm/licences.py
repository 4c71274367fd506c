"""Licence notices in texts, by matching statistics against a generalised suffix automaton.

The automaton holds every run of words of the licence texts. Each document streams through it once: after
each word it knows the longest run that ends there and stands in some licence. Long runs that follow each
other in document and licence alike are chained into the span that the notice covers.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.pieces import by_bytes

# Words of a run that counts as part of a notice, and the share of a notice's words that reveals it.
RUN_WORDS = 5
COVERED = 0.8
# Part of a long text that is split into words at once, in bytes.
_PART = 4 << 20

# ASCII capitals as small letters, other ASCII characters that no word holds as spaces.
_WORDS = bytes(
    x + 32 if 65 <= x <= 90 else x if 48 <= x <= 57 or 97 <= x <= 122 or x > 127 else 32 for x in range(256)
)

_PLACES = "array<struct<label: string, first: long>>"
_NOTICES = "array<struct<label: string, first: long, last: long, covered: double>>"


_GAP = re.compile(rb"[\x00-/:-@\[-`{-\x7f]")


def split_words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in small letters, in lists of bounded size."""
    start = 0
    while start < len(text):
        gap = _GAP.search(text, start + _PART)
        end = gap.start() if gap else len(text)
        yield text[start:end].translate(_WORDS).split()
        start = end


class LicenceAutomaton:
    """A suffix automaton of the words of several texts.

    A state stands for runs of words that occur at the same places; its link leads to the longest shorter
    run with further places.
    """

    def __init__(self, licences: dict[str, str], names: dict[str, str]):
        self.words: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.labels = list(licences)
        self.sizes: list[int] = []
        ends: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for number, text in enumerate(licences.values()):
            states = self._add(text)
            self.sizes.append(len(states))
            for end, state in enumerate(states):
                ends[state].append((number, end + 1))
        named: dict[int, list[tuple[int, str]]] = defaultdict(list)
        lengths = {name: len(self._add(name)) for name in names}
        for name, label in names.items():
            named[self._state_of(name)].append((lengths[name], label))
        by_length = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        # Names that end where a state's run ends, and the places of the run in the licences.
        self.names: list[list[tuple[int, str]]] = [[] for _ in self.next]
        for state in by_length:
            self.names[state] = named[state] + self.names[self.link[state]]
        self.ends = [ends[state] for state in range(len(self.next))]
        for state in reversed(by_length):
            if self.length[self.link[state]] >= RUN_WORDS:
                self.ends[self.link[state]] = self.ends[self.link[state]] + self.ends[state]

    def _add(self, text: str) -> list[int]:
        """Add a text; returns the state of each of its beginnings."""
        last, states = 0, []
        for word in (x for part in split_words(text.encode()) for x in part):
            last = self._extend(last, self.words.setdefault(word, len(self.words)))
            states.append(last)
        return states

    def _state_of(self, text: str) -> int:
        state = 0
        for word in text.encode().translate(_WORDS).split():
            state = self.next[state][self.words[word]]
        return state

    def _new(self, length: int, edges: dict[int, int], link: int) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _extend(self, last: int, word: int) -> int:
        held = self.next[last].get(word)
        if held is not None:
            return held if self.length[held] == self.length[last] + 1 else self._split(last, word, held)
        state = self._new(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            held = self.next[last][word]
            self.link[state] = held if self.length[held] == self.length[last] + 1 else self._split(last, word, held)
        return state

    def _split(self, last: int, word: int, held: int) -> int:
        """Give the runs of ``held`` that end ``last`` a state of their own."""
        state = self._new(self.length[last] + 1, dict(self.next[held]), self.link[held])
        self.link[held] = state
        while last >= 0 and self.next[last].get(word) == held:
            self.next[last][word] = state
            last = self.link[last]
        return state

    def scan(self, text: bytes) -> tuple[int, list[dict], list[dict]]:
        """Number of words, places of names, and licence notices of a text."""
        count = state = length = 0
        before = -1
        places, runs = [], []
        for words in split_words(text):
            numbers = np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))
            at = np.flatnonzero(numbers >= 0)
            for place, word in zip((at + count).tolist(), numbers[at].tolist(), strict=True):
                if place != before + 1 or word not in self.next[state]:
                    if length >= RUN_WORDS:
                        runs.append((before + 1, length, state))
                    if place != before + 1:
                        state = length = 0
                    while state and word not in self.next[state]:
                        state = self.link[state]
                        length = self.length[state]
                # Every word with a number leads on from the empty run.
                state = self.next[state][word]
                length += 1
                before = place
                places += ({"label": label, "first": place + 1 - size} for size, label in self.names[state] if size <= length)
            count += len(words)
        if length >= RUN_WORDS:
            runs.append((before + 1, length, state))
        return count, places, self._chained(runs)

    def _chained(self, runs: list[tuple[int, int, int]]) -> list[dict]:
        """Notices made of runs, given as (end, length, state), that keep the order of a licence."""
        parts: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        for end, length, state in runs:
            for number, place in self.ends[state]:
                parts[number].append((end, place, length))
        notices = []
        for number, held in parts.items():
            size = self.sizes[number]
            # The fullest chain that ends with each part, as covered words and first word; and of all
            # chains with the same first word the fullest, as covered words and last word.
            chains: list[tuple[int, int]] = []
            fullest: dict[int, tuple[int, int]] = {}
            oldest = 0
            for k, (end, place, length) in enumerate(held):
                best = (length, end - length)
                # A notice is at most twice as long as its licence.
                while held[oldest][0] < end - 2 * size:
                    oldest += 1
                for j in range(oldest, k):
                    covered, first = chains[j]
                    new = min(length, end - held[j][0], place - held[j][1])
                    if new > 0 and end - first <= 2 * size:
                        best = max(best, (covered + new, first))
                chains.append(best)
                covered, first = best
                if covered > fullest.get(first, (0, 0))[0]:
                    fullest[first] = covered, end - 1
            free = 0
            for first, (covered, last) in sorted(fullest.items()):
                if covered >= COVERED * size and first >= free:
                    free = last + 1
                    notices.append({"label": self.labels[number], "first": first, "last": last, "covered": covered / size})
        return notices


def scan_licences(
    docs: DataFrame, licences: dict[str, str], names: dict[str, str], key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Licence names and notices in every text, one row per row of ``docs``.

    ``licences`` maps labels to notices and ``names`` maps names to labels. Both are lists that people keep, of
    a few thousand words, and go to every task. Words are runs of digits, ASCII letters in any case, and other
    characters beyond ASCII. Returns the key, ``n_words``, ``places`` (every place of a name: ``label`` and the
    number of its ``first`` word, from 0) and ``notices`` (``label``, ``first`` and ``last`` word, share ``covered``
    of the notice's words). A notice shows by four in five of its words, in runs of five or more. A NULL text
    counts as empty. Other columns are not read.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(LicenceAutomaton(licences, names))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64())]))
        notices = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("covered", pa.float64())]))
        for batch in by_bytes(batches, "text"):
            found = zip(*(automaton.value.scan(x) for x in batch.column("text").to_pylist()), strict=True)
            columns = [pa.array(x, kind) for x, kind in zip(found, (pa.int64(), places, notices), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n_words", "places", "notices"])

    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    scanned = texts.mapInArrow(scan, f"id {kind}, n_words long, places {_PLACES}, notices {_NOTICES}")
    return scanned.withColumnRenamed("id", key)
