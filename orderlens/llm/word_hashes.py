"""Vectorised splitting and hashing of words over Arrow text columns.

Tasks that compare word sequences need one 64-bit hash per word of every text. These helpers work on
the UTF-8 bytes of a whole batch at once, so no Python object is made for a word.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return; A to Z count as a to z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text hashed in one go: bounds the working arrays to about 30 bytes per byte of text. A
# single longer text is taken whole.
CHUNK_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_VALUES[65:91] = _VALUES[97:123]
_VALUES[_SPACES] = 0


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest chunk seen."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, length: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < length:
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(length, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up, cls.down


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each text; NULL counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts that hold about ``size`` bytes each, at least one text."""
    first, last = 0, len(offsets) - 1
    while first < last:
        end = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        end = min(max(end, first + 1), last)
        yield first, end
        first = end


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and the index of each text's first word (one more at the end)."""
    spaces = _SPACES[data]
    edges = np.ones(len(data) + 1, bool)
    edges[1:-1] = spaces[:-1]
    edges[offsets] = True
    starts = np.flatnonzero(edges[:-1] & ~spaces)
    edges[1:-1] = spaces[1:]
    edges[offsets] = True
    ends = np.flatnonzero(edges[1:] & ~spaces) + 1
    up, down = _Powers.of(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * up[: len(data)], out=sums[1:], dtype=np.uint64)
    words = mix((sums[ends] - sums[starts]) * down[starts])
    return words, np.searchsorted(starts, offsets)


def hash_shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``size``-word shingles.

    A text of fewer words has its whole sequence as its one shingle; a text without words has none.
    """
    total = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size):
        total = mix(total + words[k : k + len(total)] + np.uint64(k + 1))
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= size:
            own = np.sort(total[a : b - size + 1])
            keep = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            out.append(own[keep])
        elif b > a:
            short = np.zeros(1, np.uint64)
            for k in range(b - a):
                short = mix(short + words[a + k : a + k + 1] + np.uint64(k + 1))
            out.append(mix(short + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def text_shingles(texts: pa.Array, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Index of the first text and the shingle sets of consecutive texts, a chunk at a time."""
    data, offsets = text_buffers(texts)
    for first, end in chunks(offsets):
        part = data[offsets[first] : offsets[end]]
        words, bounds = hash_words(part, offsets[first : end + 1] - offsets[first])
        yield first, hash_shingles(words, bounds, size)
