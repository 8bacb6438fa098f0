"""Ranked lexical search over an index of hashed max-sketches.

Terms are runs of letters and digits, in lower case as far as A-Z goes. A
document's score for a query sums, over the query's terms, the term's weight
(rarer terms weigh more) times its impact in the document, which grows with
the term's count and shrinks with the document's length.

The index holds two things per document: its terms with their counts, and a
sketch of fixed size, in which every term is hashed to a coordinate and each
coordinate keeps the largest count. Impacts grow with the count, so looking a
query up in the sketch gives an upper bound of the score. A search computes
these bounds for all documents and a block of queries at once, then scores
documents exactly in descending order of their bounds, until the next bound
is below the score of the last document on the list. Results are exact.

Edge cases: null and empty texts have no terms and are never found; a query
without known terms has no results; repeated rows of documents or queries each
count on their own; of equal scores the smaller ``doc_id`` comes first, and a
null one last. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapidary.llm import text_arrays as ta
from lapidary.session import new_work_dir

#: Coordinates of a sketch.
SKETCH_SIZE = 4096
#: A coordinate holds counts up to here; this value also stands for all larger ones.
MOST = 255
#: Queries are answered in blocks of at most so many queries and distinct terms (one query at least).
BLOCK_QUERIES = 500
BLOCK_TERMS = 40_000
#: Documents of one batch that a query scores before it looks at its threshold again.
_STEP = 32
_DOCS = 1024
_NO_ID = np.iinfo(np.int64).max

_TERM_BYTE = np.full(256, ord(" "), np.uint8)  # other ASCII characters separate terms
_TERM_BYTE[128:] = np.arange(128, 256)
for _byte in b"0123456789abcdefghijklmnopqrstuvwxyz":
    _TERM_BYTE[_byte] = _byte
for _byte in b"ABCDEFGHIJKLMNOPQRSTUVWXYZ":
    _TERM_BYTE[_byte] = _byte + 32


def term_counts(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of texts: their rows, the rows' offsets, and each row's distinct terms (sorted codes) and counts."""
    data, offsets = ta.text_bytes(texts)
    for low, high in ta.row_blocks(offsets, rows=_DOCS):
        block = _TERM_BYTE[data[offsets[low]:offsets[high]]]
        starts, rows = ta.word_starts(block, offsets[low:high + 1] - offsets[low])
        codes = ta.word_codes(block, starts)
        row = np.repeat(np.arange(high - low), np.diff(rows))
        order = np.lexsort((codes, row))
        codes, row = codes[order], row[order]
        first = np.flatnonzero(np.concatenate(([True], (codes[1:] != codes[:-1]) | (row[1:] != row[:-1])))[:len(codes)])
        yield slice(low, high), np.searchsorted(row[first], np.arange(high - low + 1)), codes[first], \
            np.diff(np.append(first, len(codes)))


def sketches(offsets: np.ndarray, codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Coordinatewise maxima of each row's term counts."""
    out = np.zeros((len(offsets) - 1, SKETCH_SIZE), np.uint8)
    row = np.repeat(np.arange(len(out)), np.diff(offsets))
    np.maximum.at(out.reshape(-1), row * SKETCH_SIZE + _coordinate(codes), np.minimum(counts, MOST).astype(np.uint8))
    return out


def _coordinate(codes: np.ndarray) -> np.ndarray:
    return (codes % np.uint64(SKETCH_SIZE)).astype(np.int64)


def _binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value per row from the row's part of an array."""
    ends = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, ends, pa.py_buffer(np.ascontiguousarray(values))])


def _values(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column written by ``_binary`` as one array, and the rows' offsets in it."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    return data.view(kind), (ends - ends[0]) // data.view(kind).itemsize


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Write the index of all documents to the new folder ``path`` and return it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, offsets, codes, counts in term_counts(batch.column("text")):
                total = np.concatenate(([0], np.cumsum(counts)))[offsets]
                whole = np.arange(len(offsets), dtype=np.int64) * SKETCH_SIZE
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[rows], pa.array(np.diff(total)), _binary(codes, offsets),
                     _binary(counts.astype(np.uint32), offsets), _binary(sketches(offsets, codes, counts).reshape(-1), whole)],
                    ["doc_id", "n_terms", "terms", "counts", "sketch"])

    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        read, "doc_id long, n_terms long, terms binary, counts binary, sketch binary").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


class Queries:
    """A block of queries as arrays: the terms of each, with their repeats and weights."""

    def __init__(self, rows: list[tuple[int, Counter]]):
        self.ids = [key for key, _ in rows]
        self.offsets = np.concatenate(([0], np.cumsum([len(terms) for _, terms in rows]))).astype(np.int64)
        self.codes = np.array([code for _, terms in rows for code in terms], np.uint64)
        self.repeats = np.array([n for _, terms in rows for n in terms.values()], np.int64)
        self.weights = np.zeros(len(self.codes), np.int64)

    def weigh(self, documents_with: dict[int, int], documents: int) -> None:
        """Terms that no document holds keep the weight 0."""
        for k, code in enumerate(self.codes.tolist()):
            if code in documents_with:
                share = (2 * documents + 2) / (2 * documents_with[code] + 1)
                self.weights[k] = self.repeats[k] * math.floor(1000 * math.log(share))

    def bounds(self) -> np.ndarray:
        """The matrix that turns impacts by coordinate into one bound per query."""
        out = np.zeros((SKETCH_SIZE, len(self.ids)))
        query = np.repeat(np.arange(len(self.ids)), np.diff(self.offsets))
        np.add.at(out, (_coordinate(self.codes), query), self.weights)
        return out.astype(np.float32)


def query_blocks(queries: DataFrame, key: str) -> Iterator[Queries]:
    """All queries, read by the driver one bounded block at a time."""
    rows, n_terms = [], 0
    for row in queries.select(F.col(key).cast("long"), "text").toLocalIterator():
        (_, _, codes, counts), = term_counts(pa.array([row[1]], pa.string()))
        terms = Counter(dict(zip(codes.tolist(), counts.tolist())))
        if rows and (len(rows) == BLOCK_QUERIES or n_terms + len(terms) > BLOCK_TERMS):
            yield Queries(rows)
            rows, n_terms = [], 0
        rows.append((row[0], terms))
        n_terms += len(terms)
    if rows:
        yield Queries(rows)


def impact(counts: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How much a term's count says about a document whose relative length, in percent, is ``length``."""
    return 1_000_000_000 * counts // (1000 * counts + 12 * length)


def _find(codes: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted code lies in its own sorted range [low, high) of codes; -1 if it is not there."""
    end = high
    for _ in range(int((high - low).max(initial=0)).bit_length()):
        middle = (low + high) >> 1
        open_ = low < high
        below = codes[np.minimum(middle, len(codes) - 1)] < wanted
        low, high = np.where(open_ & below, middle + 1, low), np.where(open_ & ~below, middle, high)
    hit = low < end
    hit[hit] = codes[low[hit]] == wanted[hit]
    return np.where(hit, low, -1)


class Best:
    """The best documents of each query so far, best first."""

    def __init__(self, queries: int, top: int):
        self.scores = np.zeros((queries, top), np.int64)
        self.docs = np.full((queries, top), _NO_ID)

    def add(self, query: np.ndarray, docs: np.ndarray, scores: np.ndarray) -> None:
        """Take in scored documents, given in groups by ascending query."""
        groups = np.flatnonzero(np.diff(query, prepend=-1))
        for low, high in zip(groups, np.append(groups[1:], len(query))):
            q = query[low]
            both, ids = np.append(self.scores[q], scores[low:high]), np.append(self.docs[q], docs[low:high])
            order = np.lexsort((ids, -both))[:self.scores.shape[1]]
            self.scores[q], self.docs[q] = both[order], ids[order]


def search_batch(batch: pa.RecordBatch, queries: Queries, matrix: np.ndarray, documents: int, terms: int, best: Best) -> None:
    """Score the documents of a batch of the index whose bounds reach a query's threshold."""
    codes, offsets = _values(batch.column("terms"), np.uint64)
    counts, _ = _values(batch.column("counts"), np.uint32)
    sketch = _values(batch.column("sketch"), np.uint8)[0].reshape(len(batch), SKETCH_SIZE)
    ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy(zero_copy_only=False)
    length = 75 + 25 * batch.column("n_terms").to_numpy() * documents // terms

    at_most = np.zeros(sketch.shape, np.float32)
    row, coordinate = np.nonzero(sketch)
    held = sketch[row, coordinate].astype(np.int64)
    at_most[row, coordinate] = np.where(held == MOST, 1_000_000, impact(held, length[row]) + 1)
    # Sums of up to 4096 rounded products are less than one part in a thousand too low.
    bound = (at_most @ matrix).astype(np.float64) * 1.001
    order = np.argsort(-bound, axis=0)
    sizes = np.diff(queries.offsets)
    for rank in range(0, len(batch), _STEP):
        docs = order[rank:rank + _STEP].T
        reached = np.take_along_axis(bound.T, docs, 1)
        query, place = np.nonzero((reached > 0) & (reached >= best.scores[:, -1:]))
        if not len(query):
            break
        doc = docs[query, place]
        pair = np.repeat(np.arange(len(query)), sizes[query])
        first = np.cumsum(sizes[query]) - sizes[query]
        term = queries.offsets[query][pair] + np.arange(len(pair)) - first[pair]
        owner = doc[pair]
        found = _find(codes, offsets[owner], offsets[owner + 1], queries.codes[term])
        score = np.where(found >= 0, queries.weights[term] * impact(counts[found].astype(np.int64), length[owner]), 0)
        score = np.add.reduceat(score, first)
        good = score > 0
        best.add(query[good], ids[doc[good]], score[good])


def search(index: DataFrame, queries: DataFrame, key: str, path: str, top: int = 20) -> DataFrame:
    """The ``top`` best documents of every query: ``key``, ``rank`` from 1, ``doc_id`` and ``score``.

    Results of each block of queries are appended below the new folder ``path``.
    """
    spark = index.sparkSession
    documents, terms = index.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    schema = f"query int, {key} long, doc_id long, score long"
    spark.createDataFrame([], f"{key} long, rank int, doc_id long, score long").write.parquet(path)
    for block in query_blocks(queries, key) if terms else ():
        wanted = np.unique(block.codes)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(wanted) + 1, np.int64)
            for batch in batches:
                codes, _ = _values(batch.column("terms"), np.uint64)
                place = np.searchsorted(wanted, codes)
                place[wanted[np.minimum(place, len(wanted) - 1)] != codes] = len(wanted)
                total += np.bincount(place, minlength=len(total))
            held = np.flatnonzero(total[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["place", "documents"])

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best, matrix = Best(len(block.ids), top), block.bounds()
            for batch in batches:
                for start in range(0, len(batch), _DOCS):
                    search_batch(batch.slice(start, _DOCS), block, matrix, documents, terms, best)
            query, rank = np.nonzero(best.scores)
            doc = best.docs[query, rank]
            yield pa.RecordBatch.from_arrays(
                [pa.array(query.astype(np.int32)), pa.array([block.ids[q] for q in query], pa.int64()),
                 pa.array(doc, mask=doc == _NO_ID), pa.array(best.scores[query, rank])], ["query", key, "doc_id", "score"])

        if len(wanted):
            held = index.select("terms").mapInArrow(count, "place long, documents long").groupBy("place").agg(F.sum("documents"))
            block.weigh({int(wanted[place]): n for place, n in held.collect()}, documents)
            order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
            (index.mapInArrow(find, schema).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
             .select(key, "rank", "doc_id", "score").write.mode("append").parquet(path))
    return spark.read.parquet(path)


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    work = new_work_dir(spark, "search")
    index = build_index(spark.read.parquet(f"{folder}/documents.parquet"), f"{work}/index")
    return search(index, spark.read.parquet(f"{folder}/benchmark.parquet"), "item_id", f"{work}/found")
