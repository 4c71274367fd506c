"""Token counts of texts, by batch encoding in Arrow functions that return lengths only."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.pieces import PieceMemory, by_bytes, split_pieces

# Lengths of pieces by tokenizer.
_known: dict[int, PieceMemory] = {}


def count_tokens(
    docs: DataFrame, tokenizer_file: str, limit: int = 1024, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokens of each whole text, without added begin or end tokens, truncation or padding.

    ``tokenizer_file`` is a byte-level BPE tokenizer of the ``tokenizers`` library on the machine that
    calls this; its content (a vocabulary, a few MB) is broadcast. Special strings inside texts count as
    the library counts them by default. Returns the key, ``n_bytes``, ``n_tokens`` and ``over_limit``. A
    NULL or empty text has no bytes and no tokens; rows are never merged or dropped.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        known = _known.setdefault(hash(definition.value), PieceMemory())
        for batch in by_bytes(batches, "text"):
            texts = [split_pieces(x) for x in batch.column("text").to_pylist()]
            new = known.new_in(texts)
            known.update(zip(new, map(len, tokenizer.encode_batch_fast(new, add_special_tokens=False)), strict=True))
            counts = pa.array([sum(map(known.__getitem__, x)) for x in texts], pa.int64())
            sizes = pc.binary_length(batch.column("text")).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), sizes, counts], ["id", "n_bytes", "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    counted = rows.mapInArrow(lengths, f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
