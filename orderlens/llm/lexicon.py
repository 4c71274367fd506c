"""A minimal acyclic automaton that maps words to sequences of token ids.

Words that end alike share states. Each edge knows how many words come before it in its state, so the
sum of these numbers along a word's path is the word's rank, which finds its ids. The automaton is one
flat array of 32-bit numbers: a file of it can be memory-mapped by all processes of a machine.
"""

from __future__ import annotations

import numpy as np

# Longer words are not worth an entry, and the depth of the build is bounded by it.
MAX_WORD_BYTES = 40


def compile_lexicon(entries: dict[str, bytes]) -> np.ndarray:
    """The automaton for ``entries``: words and their ids as little-endian 32-bit numbers."""
    words = sorted((w.encode(), ids) for w, ids in entries.items() if 0 < len(w.encode()) <= MAX_WORD_BYTES)
    states: dict[tuple, int] = {}
    sizes: list[int] = []

    def state(first: int, last: int, depth: int) -> int:
        final = first < last and len(words[first][0]) == depth
        at, edges = first + final, []
        while at < last:
            byte, start = words[at][0][depth], at
            while at < last and words[at][0][depth] == byte:
                at += 1
            edges.append((byte, state(start, at, depth + 1)))
        own = (final, *edges)
        if own not in states:
            states[own] = len(sizes)
            sizes.append(final + sum(sizes[x] for _, x in edges))
        return states[own]

    root = state(0, len(words), 0)
    keys, targets, before = [], [], []
    for (final, *edges), number in states.items():
        passed = int(final)
        for byte, target in edges:
            keys.append(number << 8 | byte)
            targets.append(target)
            before.append(passed)
            passed += sizes[target]
    finals = [x[0] for x in states]
    ends = np.cumsum([0, *(len(ids) // 4 for _, ids in words)])
    ids = np.frombuffer(b"".join(ids for _, ids in words), "<u4")
    head = [root, len(keys), len(finals), len(words)]
    return np.concatenate([np.asarray(x, np.uint32) for x in (head, keys, targets, before, finals, ends, ids)])


class Lexicon:
    """Looks words up in a compiled automaton, many at a time."""

    def __init__(self, flat: np.ndarray):
        self.root, edges, states, words = map(int, flat[:4])
        cuts = np.cumsum([4, edges, edges, edges, states, words + 1])
        self.keys, self.targets, self.before, self.finals, self.ends, self.ids = np.split(flat, cuts)[1:]

    def ids_of(self, words: list[str]) -> list[bytes | None]:
        """The ids of each word as little-endian 32-bit numbers; None for a word that is not held."""
        if not words or not len(self.keys):
            return [None] * len(words)
        coded = [w.encode() for w in words]
        lengths = np.fromiter(map(len, coded), np.int64, len(coded))
        starts = np.cumsum(lengths) - lengths
        data = np.frombuffer(b"".join(coded) + b"\0", np.uint8)
        at = np.full(len(words), self.root, np.uint32)
        rank = np.zeros(len(words), np.int64)
        alive = np.flatnonzero((lengths > 0) & (lengths <= MAX_WORD_BYTES))
        held = np.zeros(len(words), bool)
        depth = 0
        while len(alive):
            wanted = at[alive] << np.uint32(8) | data[starts[alive] + depth]
            edge = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            found = self.keys[edge] == wanted
            alive, edge = alive[found], edge[found]
            at[alive] = self.targets[edge]
            rank[alive] += self.before[edge]
            depth += 1
            over = lengths[alive] == depth
            ended = alive[over]
            held[ended] = self.finals[at[ended]] == 1
            alive = alive[~over]
        return [
            self.ids[self.ends[r] : self.ends[r + 1]].tobytes() if ok else None
            for r, ok in zip(rank.tolist(), held.tolist(), strict=True)
        ]
