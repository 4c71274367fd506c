"""Quality scores of texts by votes of their nearest labelled neighbours in a latent space.

A text is described by how often each kind of character follows each other kind, and by how often a word
repeats the one before. These counts, weighted as in TF-IDF and reduced by a singular value
decomposition, are its latent vector. The labelled vectors are a bounded sample, which every task holds;
each document is compared with all of them, in blocks, and the most similar ones vote.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.word_hashes import chunks, hash_words, text_buffers

# Bound on the labelled documents that the classifier keeps: 4,096 vectors of 48 numbers are 0.8 MB.
LABELLED = 4096
DIMENSIONS = 48
NEIGHBOURS = 25

# Kinds of bytes: small letters, capitals, digits, each ASCII mark, each white space, other letters.
_KINDS = np.zeros(256, np.int64)
_MARKS = [x for x in range(33, 127) if not chr(x).isalnum()]
_KINDS[97:123], _KINDS[65:91], _KINDS[48:58], _KINDS[128:] = 1, 2, 3, 4
_KINDS[_MARKS] = np.arange(5, 5 + len(_MARKS))
_KINDS[[32, 10, 9]] = np.arange(3) + 5 + len(_MARKS)
_N_KINDS = int(_KINDS.max()) + 1
# Pairs of kinds, then repeated words, then all words.
N_FEATURES = _N_KINDS**2 + 2


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Counts for each text, a row each, a chunk of texts at a time."""
    data, offsets = text_buffers(texts)
    for first, end in chunks(offsets):
        for a in range(first, end, 512):
            b = min(a + 512, end)
            part, bounds = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            kinds = _KINDS[part]
            row = np.repeat(np.arange(b - a), np.diff(bounds))
            same = row[1:] == row[:-1]
            pairs = (row[1:] * N_FEATURES + kinds[:-1] * _N_KINDS + kinds[1:])[same]
            counts = np.bincount(pairs, minlength=(b - a) * N_FEATURES).reshape(b - a, N_FEATURES).astype(np.float32)
            words, starts = hash_words(part, bounds)
            repeats = np.zeros(len(words) + 1, np.int64)
            np.cumsum(np.concatenate([[False], words[1:] == words[:-1]])[: len(words)], out=repeats[1:])
            counts[:, -2] = np.maximum(repeats[starts[1:]] - repeats[starts[:-1]], 0)
            counts[:, -1] = np.diff(starts)
            yield counts


@dataclass
class LatentVotes:
    """Labelled vectors and the projection that made them."""

    weights: np.ndarray
    centre: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @staticmethod
    def _scaled(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
        shares = np.sqrt(counts / np.maximum(counts[:, :-2].sum(1, keepdims=True), 1))
        shares[:, -2:] = 4 * np.sqrt(counts[:, -2:] / np.maximum(counts[:, -1:], 1))
        return shares * weights

    @staticmethod
    def _unit(rows: np.ndarray) -> np.ndarray:
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray, dimensions: int = DIMENSIONS) -> LatentVotes:
        """Learn from the features and labels (0 to 1) of some documents."""
        held = (counts > 0).sum(0)
        weights = np.log((1 + len(counts)) / (1 + held)).astype(np.float32) + 1
        scaled = cls._scaled(counts, weights)
        centre = scaled.mean(0) if len(scaled) else np.zeros(N_FEATURES, np.float32)
        _, axes = np.linalg.eigh((scaled - centre).T @ (scaled - centre))
        axes = axes[:, ::-1][:, :dimensions].astype(np.float32)
        return cls(weights, centre, axes, cls._unit((scaled - centre) @ axes), labels.astype(np.float32))

    def score(self, counts: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
        """The neighbours' labels, weighted by similarity. Without labelled documents, 0.5."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        products = self._unit((self._scaled(counts, self.weights) - self.centre) @ self.axes) @ self.vectors.T
        near = min(neighbours, products.shape[1])
        nearest = np.argpartition(products, -near, axis=1)[:, -near:]
        votes = np.exp(8 * (np.take_along_axis(products, nearest, 1) - 1))
        return np.clip((votes * self.labels[nearest]).sum(1) / votes.sum(1), 0, 1).astype(np.float64)


def is_held_out(key: Column) -> Column:
    """Whether a document's label is kept for testing: one key in three, by checksum."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_quality(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", sample: int = LABELLED
) -> LatentVotes:
    """Fit on at most ``sample`` labelled documents that are not held out, chosen by a hash of the key.

    Rows of ``labels`` without key or label are ignored; of several labels for a key, the mean counts.
    """
    known = labels.filter(F.col(key).isNotNull() & F.col(label).isNotNull() & ~is_held_out(F.col(key)))
    known = known.groupBy(F.col(key).alias("id")).agg(F.avg(label).alias("label"))
    # Labels may name documents that the table lacks, so keys are matched before the sample is drawn.
    known = known.join(docs.select(F.col(key).alias("id")).distinct(), "id")
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(sample)
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [row.tobytes() for part in features(batch.column("text")) for row in part.astype(np.uint32)]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(counts, pa.binary())], ["label", "counts"])

    # A repeated key could bring several texts; one each keeps the bound.
    picked = rows.join(F.broadcast(chosen), "id").dropDuplicates(["id"]).select("text", "label")
    found = picked.mapInArrow(counted, "label double, counts binary").toArrow()
    counts = np.frombuffer(b"".join(found["counts"].to_pylist()), np.uint32).reshape(-1, N_FEATURES)
    return LatentVotes.fit(counts.astype(np.float32), found["label"].to_numpy())


def score_quality(docs: DataFrame, model: LatentVotes, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with ``score`` from 0 to 1; higher means that label 1 is likelier.

    Whole texts are scored, from nothing but the text; NULL counts as empty, and empty texts get a score
    as well. An existing column of that name is replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    rest = [x for x in docs.columns if x != score]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.concatenate([held.value.score(x) for x in features(batch.column(text))] or [np.zeros(0)])
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in rest), pa.array(scores)], [*rest, score])

    return docs.select(*rest).mapInArrow(scored, docs.select(*rest, F.lit(0.0).alias(score)).schema)
