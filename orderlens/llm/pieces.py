"""Pieces of text that a byte-level BPE tokenizer encodes on their own.

The tokenizer's split pattern never joins a character to white space that follows it. So a text can be
cut before every run of white space that follows another character, and the tokens of the pieces,
one after another, are the tokens of the text. Equal pieces are then encoded once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc

# The characters with Unicode's White_Space property, which the tokenizer's \s stands for.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
split_pieces = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+").findall

# What a worker remembers about pieces, in bytes, and what one piece takes besides its characters.
_REMEMBERED = 96 << 20
_PER_PIECE = 200

# Text handled at once by a task, in bytes. A longer text is cut into pieces like any other.
BATCH_BYTES = 4 << 20


def by_bytes(batches: Iterator[pa.RecordBatch], text: str, size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batches`` whose texts hold about ``size`` bytes, whatever their number of rows."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(text)).fill_null(0).to_pylist()
        first = held = 0
        for row, length in enumerate(lengths):
            if held and held + length > size:
                yield batch.slice(first, row - first)
                first, held = row, 0
            held += length
        if first < batch.num_rows:
            yield batch.slice(first)


class PieceMemory(dict):
    """Results for pieces that a worker has seen, also in earlier tasks, up to a size in bytes."""

    size = 0

    def new_in(self, texts: list[list[str]]) -> list[str]:
        """The distinct pieces of ``texts`` without a result. Forgets all others first when the memory is full."""
        if self.size > _REMEMBERED:
            self.clear()
            self.size = 0
        new = list(set(chain.from_iterable(texts)).difference(self))
        self.size += _PER_PIECE * len(new) + sum(map(len, new))
        return new
