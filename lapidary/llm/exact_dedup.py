"""Exact deduplication of documents through content-defined chunks.

White space is removed, then every text is cut wherever the bytes before a
position hash below a threshold, so equal passages are cut alike. Chunks are
deduplicated by their bytes, and each distinct one gets an identifier: its
64-bit hash, and a number that tells apart the chunks of one hash. A document
becomes the ordered list of its chunks' identifiers, and two documents are equal
if their lists are. A long document is thus read once; after that only chunks
that its task has not seen before move, and they move once.

Edge cases: null text counts as empty, and empty texts are equal to each
other; of repeated rows with one id, one row stays; a null id comes last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapidary.llm import text_arrays as ta
from lapidary.session import written

CHUNK_BYTES = 2048
LONGEST_CHUNK = 1 << 16
_WINDOW = 16
# Groups with at least this share of all rows are broadcast, unless their lists are longer than this.
LARGE_GROUP = 0.001
LONGEST_BROADCAST_LIST = 256


def cut_points(data: np.ndarray, chunk_bytes: int = CHUNK_BYTES) -> np.ndarray:
    """Positions at which a text is cut, from the 16 bytes before each of them."""
    if len(data) <= _WINDOW:
        return np.zeros(0, np.int64)
    codes = data.astype(np.uint64)
    width = 1
    while width < _WINDOW:  # doubles the width that each position's hash covers
        codes = codes[:-width] * np.uint64(0x9E3779B97F4A7C15) + (codes[width:] ^ (codes[width:] >> np.uint64(29)))
        width *= 2
    low = ta.mix(codes) < np.uint64(2**64 // chunk_bytes)
    low[1:] &= ~low[:-1]  # a repeated character never cuts a text into single bytes
    return np.flatnonzero(low) + _WINDOW


def chunks_between(text: bytes, cuts: list[int]) -> list[bytes]:
    """The chunks between the cuts; those that are too long are cut again at fixed lengths."""
    edges = [0, *cuts, len(text)]
    return [text[start:min(end, start + LONGEST_CHUNK)] for low, end in zip(edges, edges[1:])
            for start in range(low, end, LONGEST_CHUNK)]


def document_chunks(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """For each row: a row number, ``doc_id``, code points, the text's digest and its chunks."""
    schema = pa.schema({"row": pa.int64(), "doc_id": pa.int64(), "n_points": pa.int64(), "text_sha256": pa.string(),
                        "chunks": pa.list_(pa.binary())})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            data, offsets = ta.text_bytes(batch.column("text"))
            points = np.diff(np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets])
            solid = ~ta.IS_SPACE[data]
            edges = np.concatenate(([0], np.cumsum(solid)))[offsets]
            data = data[solid]
            for low, high in ta.row_blocks(edges):
                block = data[edges[low]:edges[high]]
                raw = block.tobytes()
                cuts = cut_points(block, chunk_bytes)
                digests, chunks = [], []
                for start, end in zip(edges[low:high] - edges[low], edges[low + 1:high + 1] - edges[low]):
                    text = raw[start:end]
                    # Cuts whose window reaches into the row before are not the text's own.
                    own = cuts[np.searchsorted(cuts, start + _WINDOW + 1):np.searchsorted(cuts, end)] - start
                    digests.append(hashlib.sha256(text).hexdigest())
                    chunks.append(chunks_between(text, own.tolist()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row + low, row + high)), batch.column("doc_id").slice(low, high - low),
                     pa.array(points[low:high]), pa.array(digests, pa.string()),
                     pa.array(chunks, pa.list_(pa.binary()))], schema=schema)
            row += len(offsets) - 1

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        read, "row long, doc_id long, n_points long, text_sha256 string, chunks array<binary>")


def number_chunks(texts: DataFrame) -> DataFrame:
    """For each ``row``, the places of chunks that share a hash with another one, each with its number.

    Number 0, which nearly all chunks have, is left out. ``texts`` has ``row``,
    ``chunks`` and their hashes as ``codes``.
    """
    placed = texts.select("row", F.posexplode(F.arrays_zip("codes", "chunks")).alias("place", "c")).select(
        "row", "place", "c.codes", "c.chunks").toDF("row", "place", "code", "chunk")
    distinct = placed.select("code", "chunk").distinct()
    shared = written(distinct.groupBy("code").count().where("count > 1").select("code"), "shared-hashes")
    alike = placed.join(shared, "code")
    numbers = alike.select("code", "chunk").distinct().withColumn(
        "number", F.row_number().over(Window.partitionBy("code").orderBy("chunk")) - 1).where("number > 0")
    return (alike.join(numbers, ["code", "chunk"]).groupBy("row")
            .agg(F.sort_array(F.collect_list(F.struct("place", "number"))).alias("numbers")))


def exact_duplicates(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, hash_bits: int = 64) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical without white space. Of equal
    texts the longest original stays, then the one with the smallest id.
    Fewer ``hash_bits`` make more chunks share a hash, which changes no result.
    """
    code = F.transform("chunks", lambda chunk: F.shiftrightunsigned(F.xxhash64(chunk), 64 - hash_bits))
    texts = written(document_chunks(docs, chunk_bytes).withColumn("codes", code), "chunks")
    numbers = written(number_chunks(texts), "chunk-numbers")
    rows = texts.drop("chunks").join(numbers, "row", "left").withColumn(
        "numbers", F.coalesce("numbers", F.array().cast(numbers.schema["numbers"].dataType)))
    # Counts and best rows are partial sums, so a text with many copies is no hot spot.
    best = F.min(F.struct((-F.col("n_points")).alias("n"), F.col("doc_id").isNull().alias("none"), "doc_id", "row"))
    identifiers = ["codes", "numbers"]
    groups = written(rows.groupBy(identifiers).agg(F.count("*").alias("group_size"), best.alias("best")), "equal-texts")
    total = groups.agg(F.sum("group_size")).first()[0] or 0
    # At most 1 / LARGE_GROUP groups are this large, so they fit a broadcast; their rows stay where they are.
    is_large = (F.col("group_size") >= LARGE_GROUP * total) & (F.size("codes") <= LONGEST_BROADCAST_LIST)
    large = F.broadcast(groups.where(is_large))
    found = rows.join(large, identifiers).unionByName(
        rows.join(large, identifiers, "left_anti").join(groups.where(~is_large), identifiers))
    return found.select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
                        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256")


def exact_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts among the folder's documents, and which document of each stays."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
