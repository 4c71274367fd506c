"""Documents that hold passages of a benchmark, copied or paraphrased, by latent semantic retrieval.

1. Words that the benchmark uses are counted over all documents, which gives their TF-IDF weights.
2. A randomised singular value decomposition (Halko et al., 2011) of the weighted benchmark passages
   gives each word a short latent vector. Its products over the passages are summed by Spark.
3. Windows of every document are compared with all passages by cosine in the latent space.
4. Near passages stay if enough of their words are around the window, in any order. The longest common subsequence
   of words then tells how much of the passage the document holds. Where that is not nearly all, its end, where a question has its answer, must be there too.

The benchmark is the query set and is held by every task: its size is bounded by ``MAX_BENCHMARK_WORDS``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.word_hashes import chunks, hash_words, mix, text_buffers

DIMENSIONS = 64
_SPARE_DIMENSIONS = 16
# Words of a document's window; windows start at every half of one.
WINDOW = 64
# A window is near to a passage when its vector reaches this far along the passage's own vector. Half of a
# passage's words, mostly common ones and split over two windows, reach 0.15.
MIN_REACH = 0.1
# Share of a passage's words, in order, that makes a copy; and one that does with the passage's end.
COPIED, PARAPHRASED = 0.8, 0.5
ANSWER_WORDS = 4
MAX_BENCHMARK_WORDS = 20_000_000
_ROW_BLOCK = 4096


def _word_lists(texts: pa.Array) -> Iterator[np.ndarray]:
    data, offsets = text_buffers(texts)
    for first, end in chunks(offsets):
        words, bounds = hash_words(data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first])
        yield from np.split(words, bounds[1:-1])


def _positions(vocabulary: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``words`` stand in the sorted ``vocabulary``, and which of them do."""
    at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    return at, vocabulary[at] == words


def word_weights(docs: DataFrame, vocabulary: np.ndarray, text: str = "text") -> np.ndarray:
    """Inverse document frequency, over all of ``docs``, of each word of a sorted vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = np.zeros(len(shared.value), np.int64), 0
        for batch in batches:
            for words in _word_lists(batch.column("text")):
                at, known = _positions(shared.value, words)
                held[np.unique(at[known])] += 1
            rows += batch.num_rows
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *used]), pa.array([rows, *held[used]])], ["word", "documents"])

    texts = docs.select(F.col(text).alias("text"))
    counted = texts.mapInArrow(count, "word long, documents long").groupBy("word").agg(F.sum("documents").alias("documents")).toArrow()
    documents = np.zeros(len(vocabulary) + 1)
    documents[counted["word"].to_numpy()] = counted["documents"].to_numpy()
    return np.log1p((1 + documents[-1]) / (1 + documents[:-1])).astype(np.float32)


def _random_row(words: np.ndarray, width: int) -> np.ndarray:
    """A fixed random vector for each word, the same in every task."""
    cells = mix(words[:, None] + np.arange(1, width + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    return (cells >> np.uint64(40)).astype(np.float32) / np.float32(1 << 23) - 1


def latent_words(benchmark: DataFrame, vocabulary: np.ndarray, weights: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """The latent vector of each word: right singular vectors of the passages' TF-IDF matrix.

    Two passes of subspace iteration start from random vectors. In each, tasks project their passages and
    return the products by blocks of words, which Spark adds up.
    """
    width = min(dimensions + _SPARE_DIMENSIONS, len(vocabulary))
    spark = benchmark.sparkSession
    basis = _random_row(vocabulary, width)
    for _ in range(3):
        shared = spark.sparkContext.broadcast((vocabulary, weights, np.linalg.qr(basis)[0].astype(np.float32)))

        def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vocabulary, weights, basis = shared.value
            total = np.zeros_like(basis)
            for batch in batches:
                for words in _word_lists(batch.column("text")):
                    at, times = np.unique(_positions(vocabulary, words)[0], return_counts=True)
                    row = weights[at] * times
                    row /= max(np.linalg.norm(row), 1e-9)
                    total[at] += np.outer(row, row @ basis[at])
            for k in range(0, len(total), _ROW_BLOCK):
                yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([total[k : k + _ROW_BLOCK].tobytes()])], ["block", "sums"])

        def add(table: pa.Table) -> pa.Table:
            total = np.sum([np.frombuffer(x, np.float32) for x in table["sums"].to_pylist()], axis=0, dtype=np.float32)
            return pa.table({"block": table["block"][:1], "sums": pa.array([total.tobytes()])})

        kind = "block long, sums binary"
        summed = benchmark.select("text").mapInArrow(products, kind).groupBy("block").applyInArrow(add, kind).toArrow().sort_by("block")
        basis = np.frombuffer(b"".join(summed["sums"].to_pylist()), np.float32).reshape(len(vocabulary), width)
    left, _, _ = np.linalg.svd(basis, full_matrices=False)
    return left[:, :dimensions].astype(np.float32)


def word_places(passage: np.ndarray) -> dict[int, int]:
    """For each word of a passage, a number with a bit set at each of its places."""
    places: dict[int, int] = {}
    for k, word in enumerate(passage.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    return places


def common_words(places: dict[int, int], length: int, words: list[int]) -> int:
    """Length of the longest common subsequence, by the bit-parallel method of Hyyrö (2004)."""
    full = row = (1 << length) - 1
    for word in words:
        if word in places:
            met = row & places[word]
            row = (row + met | row - met) & full
    return length - row.bit_count()


class _Retrieval:
    """Finds the passages that a document holds."""

    def __init__(self, items: list, passages: list[np.ndarray], vocabulary: np.ndarray, vectors: np.ndarray):
        self.items, self.passages, self.vocabulary = items, passages, vocabulary
        self.vectors = np.vstack([vectors, np.zeros((1, vectors.shape[1]), np.float32)])
        # A long passage is looked for by each of its windows.
        self.owners, rows = [], []
        for k, words in enumerate(passages):
            for start in range(0, max(len(words) - WINDOW // 2, 1), WINDOW // 2):
                self.owners.append(k)
                rows.append(self.vectors[np.searchsorted(vocabulary, words[start : start + WINDOW])].sum(0))
        self.owners = np.array(self.owners, np.int64)
        rows = np.array(rows, np.float32)
        self.lengths = np.linalg.norm(rows, axis=1)
        self.queries = self._unit(rows).T
        self.sizes = np.array([len(p) for p in passages])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.spots = np.searchsorted(vocabulary, np.concatenate(passages))
        last = self.starts + self.sizes - 1
        self.ends = self.spots[np.maximum(last[:, None] - np.arange(ANSWER_WORDS), self.starts[:, None])]
        self.held = np.zeros(len(vocabulary) + 1, bool)
        self.places = [(word_places(p), word_places(p[-ANSWER_WORDS:])) for p in passages]

    @staticmethod
    def _unit(rows: np.ndarray) -> np.ndarray:
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)

    def _possible(self, at: np.ndarray, asked: np.ndarray) -> np.ndarray:
        """Those of the passages ``asked`` that words at these places of the vocabulary could hold in some order."""
        self.held[at] = True
        self.held[-1] = False
        sizes = self.sizes[asked]
        stops = np.cumsum(sizes)
        spots = self.spots[np.arange(sizes.sum()) + np.repeat(self.starts[asked] - stops + sizes, sizes)]
        share = np.add.reduceat(self.held[spots], stops - sizes, dtype=np.int64) / sizes
        answered = self.held[self.ends[asked]].all(1)
        self.held[at] = False
        return asked[share >= np.where(answered, PARAPHRASED, COPIED)]

    def _together(self, k: int, words: list[int]) -> float:
        """Share of a passage that ``words`` hold, 0 without the passage's end."""
        size, answer = len(self.passages[k]), min(ANSWER_WORDS, len(self.passages[k]))
        return common_words(self.places[k][0], size, words) / size if common_words(self.places[k][1], answer, words) == answer else 0.0

    def _around(self, at: np.ndarray, windows: np.ndarray, asked: list[np.ndarray]) -> Iterator[tuple[int, int]]:
        """Windows with each passage asked there that the words around could hold."""
        half = WINDOW // 2
        for window, some in zip(windows.tolist(), asked, strict=False):
            size = int(self.sizes[some].max())
            for k in self._possible(at[max(window * half - size, 0) : (window + 2) * half + size], some).tolist():
                yield window, k

    def leaks(self, words: np.ndarray) -> list[dict]:
        """Passages that the text with these words holds, with the share of each that was found."""
        if not len(words):
            return []
        at, known = _positions(self.vocabulary, words)
        at[~known] = len(self.vocabulary)
        half = WINDOW // 2
        sums = np.add.reduceat(self.vectors[at], np.arange(0, len(words), half))
        sums[:-1] += sums[1:]
        near, query = np.nonzero(sums @ self.queries >= MIN_REACH * self.lengths)
        if not len(near):
            return []
        # What the whole text cannot hold need not be looked for in its windows.
        possible = np.zeros(len(self.passages), bool)
        possible[self._possible(at, np.unique(self.owners[query]))] = True
        kept = possible[self.owners[query]]
        pairs = np.unique(near[kept] * len(self.passages) + self.owners[query[kept]])
        windows, firsts = np.unique(pairs // len(self.passages), return_index=True)
        asked = np.split(pairs % len(self.passages), firsts[1:])
        best: dict[int, dict] = {}
        for window, k in self._around(at, windows, asked):
            size, answer = len(self.passages[k]), min(ANSWER_WORDS, len(self.passages[k]))
            around = words[max(window * half - size, 0) : (window + 2) * half + size].tolist()
            share = common_words(self.places[k][0], size, around) / size
            if share < PARAPHRASED or k in best and share <= best[k]["share"]:
                continue
            answered = common_words(self.places[k][1], answer, around) == answer
            if answered and share < COPIED:
                # Common words in order are found in any long text: a paraphrase has them and the end together.
                share = max(self._together(k, around[at : at + 2 * size]) for at in range(0, max(len(around) - size, 1), max(size // 4, 1)))
                if share < PARAPHRASED or k in best and share <= best[k]["share"]:
                    continue
            if share >= COPIED or answered:
                best[k] = {"item_id": self.items[k], "share": share, "answered": answered}
        return list(best.values())


def mark_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", leaks: str = "leaks") -> DataFrame:
    """``docs`` with ``leaks``: the benchmark passages that each whole text holds.

    A leak has ``item_id``, ``share`` (of the passage's words found in order) and ``answered`` (whether
    the passage's last words are among them). Texts without leaks, NULL texts included, get an empty
    list. Passages without words are not looked for. An existing column of that name is replaced.
    """
    passages = benchmark.select(F.col(item).alias("item_id"), F.coalesce(text, F.lit("")).alias("text"))
    held = passages.toArrow()
    lists = [x for chunk in held["text"].chunks for x in _word_lists(chunk)]
    if sum(map(len, lists)) > MAX_BENCHMARK_WORDS:
        raise ValueError(f"the benchmark has more than {MAX_BENCHMARK_WORDS} words; check the documents against parts of it")
    real = [(i, x) for i, x in zip(held["item_id"].to_pylist(), lists, strict=True) if len(x)]
    rest = [x for x in docs.columns if x != leaks]
    kind = f"array<struct<item_id: {passages.schema['item_id'].dataType.simpleString()}, share: double, answered: boolean>>"
    schema = docs.select(*rest, F.lit(None).cast(kind).alias(leaks)).schema
    if not real:
        return docs.select(*rest, F.array().cast(kind).alias(leaks))
    vocabulary = np.unique(np.concatenate([x for _, x in real]))
    weights = word_weights(docs, vocabulary, text)
    vectors = latent_words(passages, vocabulary, weights) * weights[:, None]
    search = docs.sparkSession.sparkContext.broadcast(_Retrieval([i for i, _ in real], [x for _, x in real], vocabulary, vectors))

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [search.value.leaks(words) for words in _word_lists(batch.column(text))]
            column = pa.array(found, pa.list_(pa.struct([("item_id", held.schema.field("item_id").type), ("share", pa.float64()), ("answered", pa.bool_())])))
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in rest), column], [*rest, leaks])

    return docs.select(*rest).mapInArrow(marked, schema)
