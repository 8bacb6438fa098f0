"""Removal of repeated passages, found through anchors of fixed-size blocks.

A passage is a window of 13 consecutive words. Every such window contains a
whole block of 7 words that starts at a multiple of 7 in its document, so a
repeated passage shows up when all rolling 7-word windows are looked up among
the non-overlapping blocks of the corpus. Only around such anchors are the
13-word windows themselves compared, which extends the hits to maximal
repeats. The passage stays in the document with the smallest id.

Edge cases: null and empty texts have no words; documents with one id never
take passages from each other; a passage repeated only within one document
stays; a null id counts as the largest.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lapidary.llm import ranges, text_arrays as ta

WINDOW = 13
BLOCK = 7
#: Anchors are compared by this many bits; what they let through is compared in full.
_ANCHOR_BITS = 40


def _codes(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Word fingerprints of a range of documents and the rows' word offsets."""
    data, offsets = ta.text_bytes(table.column("text"))
    starts, rows = ta.word_starts(data, offsets)
    return ta.word_codes(data, starts), rows


def _anchors(codes: np.ndarray) -> np.ndarray:
    return ta.window_codes(codes, BLOCK) >> np.uint64(64 - _ANCHOR_BITS)


def remove_repeated_passages(docs: DataFrame, range_bytes: int = ranges.RANGE_BYTES) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and the remaining ``text`` of every document.

    A word goes if a window of 13 words that covers it also starts in a
    document with a smaller id. Remaining words are joined by single spaces.
    """
    docs, buckets = ranges.by_id_range(docs, range_bytes)
    message = "bucket int, part int, windows binary, blocks binary"

    def send_anchors(table: pa.Table) -> pa.Table:
        codes, rows = _codes(table)
        anchors, inside = _anchors(codes), ta.inside_rows(rows, BLOCK)
        place = np.arange(len(anchors)) - np.repeat(rows[:-1], np.diff(rows))[:len(anchors)]
        blocks = np.unique(anchors[inside & (place % BLOCK == 0)])
        windows = np.unique(anchors[inside])
        own = dict(ranges.cut(blocks, buckets, _ANCHOR_BITS))
        part = table.column("part")[0].as_py()
        return pa.Table.from_pylist(
            [{"bucket": bucket, "part": part, "windows": ranges.pack(windows[cut]),
              "blocks": ranges.pack(blocks[own[bucket]]) if bucket in own else b""}
             for bucket, cut in ranges.cut(windows, buckets, _ANCHOR_BITS)], _schema(message))

    def probe_blocks(table: pa.Table) -> pa.Table:
        """Answer each range with its windows that are a block somewhere and occur in another range."""
        blocks = ranges.unpack_all(table.column("blocks"))
        parts, own = table.column("part").to_pylist(), []
        found_in = np.zeros(len(blocks), np.int32)
        for packed in table.column("windows").to_pylist():
            windows = ranges.unpack(packed)
            own.append(np.searchsorted(blocks, windows[ranges.contains(blocks, windows)]))
            found_in[own[-1]] += 1
        return _answers(parts, [blocks[places[found_in[places] > 1]] for places in own])

    def send_passages(table: pa.Table, anchors: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _schema(message).empty_table()
        codes, rows = _codes(table)
        hit = ranges.contains(ranges.unpack_all(anchors.column("found")), _anchors(codes))
        passages = ta.window_codes(codes, WINDOW)
        hits = np.concatenate(([0], np.cumsum(hit)))
        wanted = hits[WINDOW - BLOCK + 1:][:len(passages)] > hits[:len(passages)]
        passages = np.unique(passages[wanted & ta.inside_rows(rows, WINDOW)])
        part = table.column("part")[0].as_py()
        return pa.Table.from_pylist([{"bucket": bucket, "part": part, "windows": ranges.pack(passages[cut]), "blocks": None}
                                     for bucket, cut in ranges.cut(passages, buckets)], _schema(message))

    def find_earlier(table: pa.Table) -> pa.Table:
        """Answer each range with its passages that an earlier range has, too."""
        messages = ranges.in_order(table)
        windows = [ranges.unpack(m["windows"]) for m in messages]
        known, first = np.unique(np.concatenate(windows), return_index=True)
        begins = np.cumsum([0, *map(len, windows)])
        return _answers([m["part"] for m in messages],
                        [own[first[np.searchsorted(known, own)] < begin] for own, begin in zip(windows, begins)])

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending")])  # nulls last
        codes, rows = _codes(table)
        passages, inside = ta.window_codes(codes, WINDOW), np.flatnonzero(ta.inside_rows(rows, WINDOW))
        passages = passages[inside]
        repeated = ranges.contains(ranges.unpack_all(answers.column("found")), passages)
        # Within the range, a passage belongs to the first document that has it.
        ids = table.column("doc_id").to_pylist()
        groups = np.cumsum([0, *(a != b for a, b in zip(ids, ids[1:]))])
        group = np.repeat(groups[:len(ids)], np.diff(rows))[inside] if len(ids) else inside
        order = np.argsort(passages, kind="stable")
        new = np.concatenate(([True], passages[order[1:]] != passages[order[:-1]])) if len(order) else np.zeros(0, bool)
        owner = group[order[np.flatnonzero(new)]][np.cumsum(new) - 1]
        repeated[order] |= owner < group[order]
        gone = ta.covered(inside[repeated], WINDOW, len(codes))
        removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[rows])
        texts = []
        for text, low, high, n in zip(table.column("text").to_pylist(), rows, rows[1:], removed):
            words = (text or "").encode().split()
            if n:
                words = [word for word, out in zip(words, gone[low:high].tolist()) if not out]
            texts.append(b" ".join(words))
        return pa.table({"doc_id": table.column("doc_id"), "n_words": np.diff(rows), "n_removed": removed,
                         "kept_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
                         "text": pa.array([t.decode() for t in texts], pa.string())})

    answer = "part int, found binary"
    by_part = docs.groupBy("part")
    anchors = by_part.applyInArrow(send_anchors, message).groupBy("bucket").applyInArrow(probe_blocks, answer)
    passages = (by_part.cogroup(anchors.groupBy("part")).applyInArrow(send_passages, message)
                .groupBy("bucket").applyInArrow(find_earlier, answer))
    return by_part.cogroup(passages.groupBy("part")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept_sha256 string, text string")


def _schema(fields: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in fields.split(", "))])


def _answers(parts: list[int], found: list[np.ndarray]) -> pa.Table:
    return pa.table({"part": pa.array(parts, pa.int32()), "found": pa.array([ranges.pack(f) for f in found], pa.binary())})


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated passages take from each of the folder's documents."""
    return remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet")).drop("text")
