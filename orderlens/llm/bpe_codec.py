"""Byte-level BPE encoding and decoding of whole tables.

Words that are frequent in the table are compiled into a lexicon, an automaton that every task
memory-maps; the tokenizer merges only the words that the lexicon lacks. The ids are those that the
tokenizer gives for the whole text.
"""

from __future__ import annotations

import atexit
import json
import os
import shutil
import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.lexicon import MAX_WORD_BYTES, Lexicon, compile_lexicon
from orderlens.llm.pieces import PieceMemory, by_bytes, split_pieces
from orderlens.llm.storage import write_shared

# Entries of the lexicon: a bound on its size (about 2 MB), not on the words that can be encoded.
LEXICON_WORDS = 50_000
# Ids of pieces by tokenizer.
_known: dict[int, PieceMemory] = {}


def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _merge(tokenizer, words: list[str]) -> Iterator[bytes]:
    """Ids of each word as little-endian 32-bit numbers."""
    for encoded in tokenizer.encode_batch_fast(words, add_special_tokens=False):
        yield np.asarray(encoded.ids, "<u4").tobytes()


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each word (with the white space before it) occurs in all texts: ``word``, ``count``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", 16 << 20):
            counts = Counter()
            for value in batch.column("text").to_pylist():
                counts.update(split_pieces(value))
            yield pa.RecordBatch.from_pydict({"word": pa.array(counts, pa.string()), "count": pa.array(counts.values(), pa.int64())})

    texts = docs.select(F.col(text).alias("text")).filter(F.length("text") > 0)
    return texts.mapInArrow(count, "word string, count long").groupBy("word").agg(F.sum("count").alias("count"))


def frequent_words(counts: DataFrame, size: int) -> list[str]:
    """The most frequent repeated words of ``counts``, ``size`` at most.

    Words are taken in whole classes of like frequency (within 5 %). The driver gets the sizes of the
    classes, some hundred numbers, and the chosen words, however large the table is.
    """
    repeated = counts.filter((F.octet_length("word") <= MAX_WORD_BYTES) & (F.col("count") > 1))
    held = write_shared(repeated.select("word", F.floor(F.log2("count") * 16).alias("class")), "word-classes")
    total, lowest = 0, None
    for row in held.groupBy("class").agg(F.count("*").alias("words")).orderBy(F.desc("class")).collect():
        total += row["words"]
        if total > size:
            break
        lowest = row["class"]
    return [] if lowest is None else [x["word"] for x in held.filter(F.col("class") >= lowest).select("word").collect()]


def build_lexicon(docs: DataFrame, tokenizer_file: str, text: str = "text", size: int = LEXICON_WORDS) -> str:
    """Compile the most frequent words of ``docs``, ``size`` at most, and hand the lexicon to all executors.

    Returns the name under which ``SparkFiles`` finds it there, on executors that join later too.
    """
    words = frequent_words(word_counts(docs, text), size)
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = _tokenizer(file.read())
    folder = os.path.realpath(tempfile.mkdtemp(prefix="lexicon-"))
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    np.save(os.path.join(folder, name), compile_lexicon(dict(zip(words, _merge(tokenizer, words), strict=True))))
    docs.sparkSession.sparkContext.addFile(os.path.join(folder, name))
    return name


def encode_texts(
    docs: DataFrame, tokenizer_file: str, lexicon: str, text: str = "text", ids: str = "token_ids", decoded: str | None = None
) -> DataFrame:
    """``docs`` with ``token_ids``: the ids of the whole text as packed little-endian 32-bit numbers.

    ``lexicon`` is a name that ``build_lexicon`` returned. The ids equal those of the tokenizer without
    added special tokens, truncation or padding, special strings inside texts read as it reads them by
    default. A NULL or empty text has no ids. With ``decoded``, a column of that name holds the text that the
    ids stand for, as ``decode_tokens`` gives it. Existing columns of these names are replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    tokens = docs.sparkSession.sparkContext.broadcast(token_bytes(tokenizer_file) if decoded else None)
    rest = [x for x in docs.columns if x not in (ids, decoded)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        held = Lexicon(np.load(SparkFiles.get(lexicon), mmap_mode="r"))
        known = _known.setdefault(hash(definition.value), PieceMemory())
        for batch in by_bytes(batches, text):
            texts = [split_pieces(x or "") for x in batch.column(text).to_pylist()]
            new = known.new_in(texts)
            known.update(zip(new, held.ids_of(new), strict=True))
            unseen = [x for x in new if known[x] is None]
            known.update(zip(unseen, _merge(tokenizer, unseen), strict=True))
            packed = [b"".join(map(known.__getitem__, x)) for x in texts]
            added = {ids: pa.array(packed, pa.binary())}
            if decoded:
                added[decoded] = _decoded(packed, tokens.value)
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in rest), *added.values()], [*rest, *added])

    added = [F.lit(b"").alias(ids), *([F.lit("").alias(decoded)] if decoded else [])]
    return docs.select(*rest).mapInArrow(encode, docs.select(*rest, *added).schema)


def token_bytes(tokenizer_file: str) -> list[bytes]:
    """The bytes that each token id stands for."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = json.load(file)
    # The vocabulary writes each byte as one printable character: printable Latin-1 characters stand for
    # themselves, the other bytes for the characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [x for x in range(256) if x not in plain]
    byte_of = {chr(x): x for x in plain} | {chr(256 + k): x for k, x in enumerate(others)}
    tokens = {x: bytes(byte_of[c] for c in word) for word, x in definition["model"]["vocab"].items()}
    tokens |= {x["id"]: x["content"].encode() for x in definition["added_tokens"]}
    return [tokens.get(x, b"") for x in range(max(tokens) + 1)]


def _decoded(packed: list[bytes | None], table: list[bytes]) -> pa.Array:
    numbers = (np.frombuffer(x or b"", "<u4").tolist() for x in packed)
    return pa.array([b"".join(map(table.__getitem__, x)).decode("utf-8", "replace") for x in numbers], pa.string())


def decode_tokens(frame: DataFrame, tokenizer_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``frame`` with ``decoded``: the text that packed token ids stand for, special tokens included.

    NULL ids give an empty text. Bytes that are not UTF-8 become the replacement character. An existing
    column of that name is replaced.
    """
    tokens = frame.sparkSession.sparkContext.broadcast(token_bytes(tokenizer_file))
    rest = [x for x in frame.columns if x != text]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = tokens.value
        for batch in by_bytes(batches, ids):
            columns = [*(batch.column(x) for x in rest), _decoded(batch.column(ids).to_pylist(), table)]
            yield pa.RecordBatch.from_arrays(columns, [*rest, text])

    return frame.select(*rest).mapInArrow(decode, frame.select(*rest, F.lit("").alias(text)).schema)
