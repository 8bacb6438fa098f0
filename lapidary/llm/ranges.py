"""Whole-corpus lookups of fingerprints with one shuffle of the texts.

Documents are dealt to ranges of ``doc_id`` of about equal size, small enough
for one task. A range sends the fingerprints that it wants to know about to
buckets, cut by value; a bucket sees the same fingerprint from every range and
answers each of them. Within a range equal fingerprints are sent once, so a
string that occurs everywhere costs a bucket one entry per range. Sorted
fingerprints are sent as differences, which take two to six bytes each.

All steps are parts of one plan. They group the same frame of documents by the
same column, so Spark shuffles the texts once and reads that shuffle again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGE_BYTES = 8 << 20


def by_id_range(docs: DataFrame, range_bytes: int = RANGE_BYTES) -> tuple[DataFrame, int]:
    """``doc_id``, ``text`` and ``part``, the number of the id's range; and the number of ranges.

    Later ranges hold larger ids; null ids form the last range.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size // range_bytes) + 1
    shares = [k / parts for k in range(1, parts)]
    borders = docs.agg(F.percentile_approx("doc_id", shares, 20 * parts)).first()[0] if shares else []
    borders = sorted({float(b) for b in borders or []}) or [0.0]
    splits = [float("-inf"), *borders, float("inf")]
    numbered = Bucketizer(splits=splits, inputCol="number", outputCol="part", handleInvalid="keep").transform(
        docs.withColumn("number", F.coalesce(F.col("doc_id").cast("double"), F.lit(float("nan")))))
    return numbered.select("doc_id", "text", F.col("part").cast("int").alias("part")), parts


def pack(values: np.ndarray) -> bytes:
    """Sorted fingerprints as a first value and differences, one plane of bytes after the other."""
    if not len(values):
        return b""
    planes = np.diff(values).view(np.uint8).reshape(-1, 8).T
    used = 8 - int(np.argmax(planes.any(1)[::-1])) if planes.any() else 0
    return values[:1].tobytes() + bytes([used]) + np.ascontiguousarray(planes[:used]).tobytes() \
        + (len(values).to_bytes(8, "little") if not used else b"")


def unpack(packed: bytes) -> np.ndarray:
    if not packed:
        return np.zeros(0, np.uint64)
    first, used = np.frombuffer(packed, np.uint64, 1), packed[8]
    if not used:
        return np.repeat(first, int.from_bytes(packed[9:], "little"))
    planes = np.frombuffer(packed, np.uint8, offset=9).reshape(used, -1)
    steps = np.zeros((planes.shape[1], 8), np.uint8)
    steps[:, :used] = planes.T
    return np.cumsum(np.concatenate((first, steps.view(np.uint64).ravel())), dtype=np.uint64)


def unpack_all(packed: pa.ChunkedArray) -> np.ndarray:
    """The sorted union of several packed arrays."""
    parts = [unpack(p) for p in packed.to_pylist() if p]
    return np.unique(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)


def cut(values: np.ndarray, buckets: int, bits: int = 64) -> Iterator[tuple[int, slice]]:
    """The slices of sorted fingerprints that go to each bucket."""
    borders = np.array([(k << bits) // buckets for k in range(1, buckets)], np.uint64)
    edges = [0, *np.searchsorted(values, borders).tolist(), len(values)]
    for bucket, (low, high) in enumerate(zip(edges, edges[1:])):
        if high > low:
            yield bucket, slice(low, high)


def contains(haystack: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array?"""
    if not len(haystack):
        return np.zeros(len(values), bool)
    return haystack[np.minimum(np.searchsorted(haystack, values), len(haystack) - 1)] == values


def in_order(table: pa.Table) -> list[dict]:
    """A bucket's messages by range."""
    return sorted(table.to_pylist(), key=lambda row: row["part"])
