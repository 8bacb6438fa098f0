"""Removal of long repeated strings with a family of sparse suffix arrays.

A repeat is a string of 400 bytes that starts at two places. Of the places at
which a window can start, runs share one anchor: the position with the smallest
hash in the first 256 places of the window. One suffix per run is indexed, by a
fingerprint of what all windows of the run share (its core, from the anchor on)
next to one of all that they cover together (its reach):

* if no other suffix has the core, no window of the run is repeated;
* if all suffixes with the core have one reach, every window of the run is;
* only otherwise, at the ends of repeats, single windows are looked up.

The index is a family of sorted arrays. Each range of documents is a new batch
that gets an array of its own, is merge-scanned against the existing levels for
common cores, and is merged with levels of its own size, so a suffix is moved
only a logarithmic number of times.

Edge cases: null text counts as empty; texts under 400 bytes are never touched;
every copy of a repeat goes, repeated rows included.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from lapidary.llm import ranges, text_arrays as ta

LENGTH = 400
_SPAN = 256  # places among which an anchor is elected, a power of two
_GRAM = 16
_CORE = LENGTH - _SPAN + 1


_REPEATED, _SEVERAL = np.uint64(1), np.uint64(2)
_FLAGS = _REPEATED | _SEVERAL


def _flags(reaches: np.ndarray, others: np.ndarray) -> np.ndarray:
    """What two suffixes with one core tell of each other: repeated, and perhaps with several reaches."""
    differ = ((reaches ^ others) & ~_FLAGS != 0).astype(np.uint64) * _SEVERAL
    return _REPEATED | differ | (others & _SEVERAL)


def suffix_array(cores: np.ndarray, reaches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct cores in order, each with one reach whose two lowest bits are flags.

    The flags say that the core occurs more than once, and with several reaches.
    """
    if not len(cores):
        return cores, reaches
    order = np.argsort(cores, kind="stable")
    cores, reaches = cores[order], reaches[order]
    begins = np.flatnonzero(np.concatenate(([True], cores[1:] != cores[:-1])))
    counts = np.diff(np.append(begins, len(cores)))
    out = reaches[begins].copy()
    flags = np.bitwise_or.reduceat(_flags(reaches, np.repeat(out, counts)) | (reaches & _FLAGS), begins)
    out[counts > 1] |= flags[counts > 1]
    return cores[begins], out


class SuffixLevels:
    """Suffix arrays, as (cores, reaches), whose sizes grow geometrically."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, cores: np.ndarray, reaches: np.ndarray) -> None:
        """Index a batch's suffix array, and note on both sides what it shares with earlier ones."""
        reaches = reaches.copy()
        for old_cores, old_reaches in self.levels:
            ours = np.flatnonzero(ranges.contains(old_cores, cores))
            theirs = np.searchsorted(old_cores, cores[ours])
            ours_before = reaches[ours]
            reaches[ours] |= _flags(ours_before, old_reaches[theirs])
            old_reaches[theirs] |= _flags(old_reaches[theirs], ours_before)
        self.levels.append((cores, reaches))
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            pair = zip(self.levels.pop(), self.levels.pop())
            self.levels.append(suffix_array(*map(np.concatenate, pair)))

    def repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted cores that repeat with one reach, and those that repeat with several."""
        flags = [reaches & _FLAGS for _, reaches in self.levels]
        several = np.unique(np.concatenate([c[f == _FLAGS] for (c, _), f in zip(self.levels, flags)]))
        alike = np.unique(np.concatenate([c[f == _REPEATED] for (c, _), f in zip(self.levels, flags)]))
        return np.setdiff1d(alike, several, assume_unique=True), several


@dataclass
class Runs:
    """Runs of window starts with a common anchor in a block of texts."""

    first: np.ndarray
    last: np.ndarray
    cores: np.ndarray
    reaches: np.ndarray
    prefix: np.ndarray

    def among(self, cores: np.ndarray) -> np.ndarray:
        """Runs whose core is in a sorted array."""
        return np.flatnonzero(ranges.contains(cores, self.cores))

    def windows(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and fingerprints of all windows of the chosen runs."""
        counts = self.last[runs] - self.first[runs] + 1
        starts = np.repeat(self.first[runs] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return starts, ta.span_codes(self.prefix, starts, starts + LENGTH)


def find_runs(data: np.ndarray, offsets: np.ndarray) -> Runs:
    room = np.maximum(0, np.diff(offsets) - LENGTH + 1)
    starts = np.repeat(offsets[:-1] - np.cumsum(room) + room, room) + np.arange(room.sum())
    none = np.zeros(0, np.uint64)
    if not len(starts):
        return Runs(starts, starts, none, none, none)
    codes, width = data.astype(np.uint64), 1
    while width < _GRAM:
        codes = codes[:-width] * np.uint64(0x9E3779B97F4A7C15) + (codes[width:] ^ (codes[width:] >> np.uint64(29)))
        width *= 2
    # The position in the low bits settles ties and tells where the minimum was.
    low_bits = np.uint64((1 << len(data).bit_length()) - 1)
    best = (ta.mix(codes) & ~low_bits) | np.arange(len(codes), dtype=np.uint64)
    width = 1
    while width < _SPAN:
        best = np.minimum(best[:-width], best[width:])
        width *= 2
    anchors = (best[starts] & low_bits).astype(np.int64)
    new = np.concatenate(([True], (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)))
    begins = np.flatnonzero(new)
    first, last = starts[begins], starts[np.append(begins[1:], len(starts)) - 1]
    prefix, anchors = ta.byte_prefix(data), anchors[begins]
    return Runs(first, last, ta.span_codes(prefix, anchors, anchors + _CORE),
                ta.span_codes(prefix, first, last + LENGTH), prefix)


def _blocks(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, Runs]]:
    data, offsets = ta.text_bytes(table.column("text"))
    for low, high in ta.row_blocks(offsets):
        block, own = data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        yield block, own, find_runs(block, own)


def _twice(values: np.ndarray) -> np.ndarray:
    """Sorted values that occur more than once."""
    values = np.sort(values)
    return np.unique(values[1:][values[1:] == values[:-1]])


def _join(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def _found(answers: pa.Table, kind: str) -> np.ndarray:
    return ranges.unpack_all(answers.filter(pc.equal(answers.column("kind"), kind)).column("found"))


def remove_repeated_strings(docs: DataFrame, range_bytes: int = ranges.RANGE_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and the ``kept`` bytes.

    A byte goes if a 400-byte string that covers it starts anywhere else, too.
    """
    docs, buckets = ranges.by_id_range(docs, range_bytes)
    message, answer = "bucket int, part int, cores binary, reaches binary", "part int, kind string, found binary"

    def send_suffixes(table: pa.Table) -> pa.Table:
        runs = [runs for *_, runs in _blocks(table)]
        return _messages(table, buckets, *suffix_array(_join([r.cores for r in runs]),
                                                       _join([r.reaches for r in runs]) & ~_FLAGS))

    def scan_levels(table: pa.Table) -> pa.Table:
        levels = SuffixLevels()
        batches = [(row["part"], ranges.unpack(row["cores"]), np.frombuffer(row["reaches"], np.uint64))
                   for row in ranges.in_order(table)]
        for _, cores, reaches in batches:
            levels.add(cores, reaches)
        kinds = dict(zip(("alike", "several"), levels.repeats()))
        return _answers([(part, kind, cores[ranges.contains(repeats, cores)]) for part, cores, _ in batches
                         for kind, repeats in kinds.items()])

    def send_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        several = _found(answers, "several")
        return _messages(table, buckets, np.unique(_join([runs.windows(runs.among(several))[1]
                                                          for *_, runs in _blocks(table)])))

    def compare_windows(table: pa.Table) -> pa.Table:
        batches = [(row["part"], ranges.unpack(row["cores"])) for row in table.to_pylist()]
        repeated = _twice(np.concatenate([own for _, own in batches]))
        return _answers([(part, "window", own[ranges.contains(repeated, own)]) for part, own in batches])

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        blocks = list(_blocks(table))
        alike, several = _found(answers, "alike"), _found(answers, "several")
        opened = [runs.windows(runs.among(several)) for *_, runs in blocks]
        windows = np.union1d(_found(answers, "window"), _twice(_join([codes for _, codes in opened])))
        removed, spans, kept = [], [], []
        for (data, offsets, runs), (starts, codes) in zip(blocks, opened):
            sure = runs.among(alike)
            change = np.zeros(len(data) + 1, np.int32)
            np.add.at(change, runs.first[sure], 1)
            np.add.at(change, runs.last[sure] + LENGTH, -1)
            gone = (np.cumsum(change[:-1]) > 0) | ta.covered(starts[ranges.contains(windows, codes)], LENGTH, len(data))
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            borders = offsets[offsets < len(data)]
            begins[borders] = gone[borders]
            for flags, out in ((gone, removed), (begins, spans)):
                out.append(np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets]))
            left = np.concatenate(([0], np.cumsum(~gone)))[offsets].tolist()
            raw = data[~gone].tobytes()
            kept += [raw[a:b] for a, b in zip(left, left[1:])]
        return pa.table({"doc_id": table.column("doc_id"),
                         "n_bytes": np.concatenate([np.diff(offsets) for _, offsets, _ in blocks] or [np.zeros(0, np.int64)]),
                         "n_removed": np.concatenate(removed or [np.zeros(0, np.int64)]),
                         "n_spans": np.concatenate(spans or [np.zeros(0, np.int64)]),
                         "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
                         "kept": pa.array(kept, pa.binary())})

    by_part = docs.groupBy("part")
    suffixes = by_part.applyInArrow(send_suffixes, message).groupBy("bucket").applyInArrow(scan_levels, answer)
    windows = (by_part.cogroup(suffixes.groupBy("part")).applyInArrow(send_windows, message)
               .groupBy("bucket").applyInArrow(compare_windows, answer))
    return by_part.cogroup(suffixes.unionByName(windows).groupBy("part")).applyInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def _messages(table: pa.Table, buckets: int, cores: np.ndarray, reaches: np.ndarray | None = None) -> pa.Table:
    part = table.column("part")[0].as_py() if table.num_rows else 0
    return pa.Table.from_pylist(
        [{"bucket": bucket, "part": part, "cores": ranges.pack(cores[cut]),
          "reaches": None if reaches is None else reaches[cut].tobytes()} for bucket, cut in ranges.cut(cores, buckets)],
        pa.schema({"bucket": pa.int32(), "part": pa.int32(), "cores": pa.binary(), "reaches": pa.binary()}))


def _answers(rows: list[tuple[int, str, np.ndarray]]) -> pa.Table:
    return pa.Table.from_pylist([{"part": part, "kind": kind, "found": ranges.pack(found)} for part, kind, found in rows
                                 if len(found)],
                                pa.schema({"part": pa.int32(), "kind": pa.string(), "found": pa.binary()}))


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated strings take from each of the folder's documents."""
    return remove_repeated_strings(spark.read.parquet(f"{folder}/documents.parquet")).drop("kept")
