"""A quality classifier over pooled word vectors.

Word vectors come from random indexing: every word is hashed to one of a fixed
number of slots, every slot has a sparse random index vector, and a word's
vector is the sum of the index vectors of its neighbours over the whole
corpus. Each task sums its own part, so the table of vectors has a fixed size
however large the corpus is. A document is the mean of its words' vectors,
next to the mean of random vectors for the words' shapes (capitals, digits,
symbols, a word said twice).

A two-layer network on these means learns from a bounded number of labelled
documents, and a part that it has not seen sets the temperature that makes its
scores probabilities.

Edge cases: null and empty texts have the zero vector and get its score;
labels that are null are not learned from; repeated rows get equal scores. If
all labels agree or there are none, every score is the share of good labels,
0.5 without labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapidary.llm import text_arrays as ta
from lapidary.session import checkpoint_root

WORD_SLOTS = 4096
DIMENSIONS = 32
#: At most about this many labelled documents are learned from, chosen by a hash of their id.
TRAINING_DOCUMENTS = 20_000
THRESHOLD = 0.3
_BLOCKS = 8

_SHAPE_BITS = np.zeros(256, np.uint8)
for _bit, _bytes in enumerate((range(65, 91), range(97, 123), range(48, 58), b"#$%&*<>[]{}|\\^~=+_@", b"!?",
                               b".,;:'\"()-/", range(128, 256))):
    _SHAPE_BITS[list(_bytes)] = 1 << _bit

_seeded = np.random.default_rng(11)
#: Each slot's index vector has two entries, of 1 or -1.
_PLACES = _seeded.integers(0, DIMENSIONS, (2, WORD_SLOTS))
_SIGNS = _seeded.choice([-1.0, 1.0], (2, WORD_SLOTS)).astype(np.float32)
_SHAPES = _seeded.normal(size=(256, DIMENSIONS)).astype(np.float32)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slot and shape of every word, and the rows' word offsets."""
    starts, rows = ta.word_starts(data, offsets)
    codes = ta.word_codes(data, starts)
    shapes = np.bitwise_or.reduceat(_SHAPE_BITS[data], starts) if len(starts) else np.zeros(0, np.uint8)
    shapes[1:] |= (codes[1:] == codes[:-1]).astype(np.uint8) << 7
    return (codes % np.uint64(WORD_SLOTS)).astype(np.int64), shapes, rows


def _blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, offsets = ta.text_bytes(column)
    for low, high in ta.row_blocks(offsets):
        yield low, high, data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Random-indexing vectors of all word slots, summed over all documents."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(WORD_SLOTS * DIMENSIONS)
        for batch in batches:
            for _, _, data, offsets in _blocks(batch.column("text")):
                slots, _, rows = _words(data, offsets)
                inside = ta.inside_rows(rows, 2)
                left, right = slots[:-1][inside], slots[1:][inside]
                for word, neighbour in ((left, right), (right, left)):
                    for places, signs in zip(_PLACES, _SIGNS):
                        sums += np.bincount(word * DIMENSIONS + places[neighbour], signs[neighbour], len(sums))
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(_BLOCKS)), pa.array([part.tobytes() for part in np.split(sums, _BLOCKS)])], ["block", "sums"])

    def add(block: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part, np.float64) for part in block.column("sums").to_pylist())
        return pa.table({"block": block.column("block")[:1], "sums": [total.tobytes()]})

    parts = (docs.select("text").mapInArrow(gather, "block long, sums binary")
             .groupBy("block").applyInArrow(add, "block long, sums binary").collect())
    blocks = {row["block"]: np.frombuffer(row["sums"], np.float64) for row in parts}
    if not blocks:
        return np.zeros((WORD_SLOTS, DIMENSIONS), np.float32)
    vectors = np.concatenate([blocks[b] for b in range(_BLOCKS)]).reshape(WORD_SLOTS, DIMENSIONS)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled_documents(docs: DataFrame, vectors: np.ndarray, also: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``n_words`` and ``features``, the means of the document's word and shape vectors.

    ``also`` names text columns to pass on.
    """
    table = docs.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((batch.num_rows, 2 * DIMENSIONS), np.float32)
            n_words = np.zeros(batch.num_rows, np.int64)
            for low, high, data, offsets in _blocks(batch.column("text")):
                slots, shapes, rows = _words(data, offsets)
                n_words[low:high] = counts = np.diff(rows)
                filled = np.flatnonzero(counts)
                if len(filled):
                    for part, of in enumerate((table.value[slots], _SHAPES[shapes])):
                        sums = np.add.reduceat(of, rows[filled], axis=0)
                        out[low + filled, part * DIMENSIONS:(part + 1) * DIMENSIONS] = sums / counts[filled, None]
            features = pa.FixedSizeListArray.from_arrays(pa.array(out.ravel()), 2 * DIMENSIONS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words), features.cast(pa.list_(pa.float32())), *map(batch.column, also)],
                ["doc_id", "n_words", "features", *also])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *(F.col(c).cast("string").alias(c) for c in also)
                       ).mapInArrow(pool, ", ".join(("doc_id long, n_words long, features array<float>",
                                                     *(f"{c} string" for c in also))))


@dataclass
class Network:
    """Scaled inputs, one hidden layer, and a temperature on the last sum."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def hidden(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.scale @ self.weights[0] + self.weights[1])

    def logits(self, x: np.ndarray) -> np.ndarray:
        return self.hidden(x) @ self.weights[2] + self.weights[3][0]

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))


def fit_network(x: np.ndarray, y: np.ndarray, units: int = 24, epochs: int = 60, seed: int = 5) -> Network:
    """Train on four fifths of the rows by Adam; the rest sets the temperature."""
    rng = np.random.default_rng(seed)
    if len(y) == 0 or y.min() == y.max():
        width, share = x.shape[1], float(np.clip(y.mean() if len(y) else 0.5, 0.001, 0.999))
        return Network(np.zeros(width), np.ones(width), [np.zeros((width, 1)), np.zeros(1), np.zeros(1),
                                                         np.array([np.log(share / (1 - share))])])
    order = rng.permutation(len(y))
    held, used = order[:len(y) // 5], order[len(y) // 5:]
    net = Network(x[used].mean(0), x[used].std(0) + 1e-6, [rng.normal(size=(x.shape[1], units)) / x.shape[1] ** 0.5,
                                                           np.zeros(units), np.zeros(units), np.zeros(1)])
    first, second = ([np.zeros_like(w) for w in net.weights] for _ in range(2))
    step = 0
    for _ in range(epochs):
        rng.shuffle(used)
        for batch in np.array_split(used, max(1, len(used) // 128)):
            step += 1
            hidden = net.hidden(x[batch])
            error = (net.score(x[batch]) - y[batch]) / len(batch)
            back = error[:, None] * net.weights[2] * (1 - hidden ** 2)
            gradients = [((x[batch] - net.mean) / net.scale).T @ back + 1e-4 * net.weights[0], back.sum(0),
                         hidden.T @ error, np.array([error.sum()])]
            for w, g, m, v in zip(net.weights, gradients, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    if len(held):
        logits = net.logits(x[held])
        choices = np.geomspace(0.25, 8, 41)
        loss = [np.logaddexp(0, np.where(y[held] > 0, -logits, logits) / t).mean() for t in choices]
        net.temperature = float(choices[int(np.argmin(loss))])
    return net


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None,
                  threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` (likelier good, the higher) and ``predicted`` for every document.

    ``learn_from`` is a condition on ``doc_id`` for documents whose labels may
    be learned.
    """
    checkpoint_root(docs.sparkSession)
    pooled = pooled_documents(docs, word_vectors(docs)).checkpoint()
    usable = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("double").alias("y"))
    if learn_from is not None:
        usable = usable.where(learn_from)
    usable = usable.where("doc_id IS NOT NULL AND y IS NOT NULL")
    share = TRAINING_DOCUMENTS / max(TRAINING_DOCUMENTS, usable.count())
    usable = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    sample = pooled.join(usable, "doc_id").orderBy("doc_id", "y").toPandas()
    x = np.array(sample["features"].tolist(), np.float64).reshape(-1, 2 * DIMENSIONS)
    net = fit_network(x, sample["y"].to_numpy(np.float64))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column("features").flatten().to_numpy().reshape(-1, 2 * DIMENSIONS)
            scores = net.score(features.astype(np.float64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return pooled.mapInArrow(score, "doc_id long, score double, predicted int")


def held_out(doc_id: str = "doc_id", folds: int = 5, fold: int = 0) -> Column:
    """Is the document in the given fold, by the checksum of its id?"""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def documents_by_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score the folder's documents; a fifth of them is never learned from."""
    scored = score_quality(spark.read.parquet(f"{folder}/documents.parquet"),
                           spark.read.parquet(f"{folder}/labels.parquet"), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
