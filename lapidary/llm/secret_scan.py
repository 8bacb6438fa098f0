"""Secret scan: fixed patterns, and a conditional random field for what they miss.

The patterns find assignments to password-like names, access key ids and long
hexadecimal strings. A linear-chain conditional random field then tags every
word as the beginning, the inside or the outside of a secret. It sees the shape
and length of the word and of its two neighbours, whether they are cue words
such as *password*, and how many assignments the text holds. It is trained on
a bounded sample of the same documents, with the patterns' matches as labels,
and so learns what surrounds secrets, not only what the patterns spell out.

Decoding is exact: a word whose evidence against a secret outweighs anything
that transitions could add is outside in every best path, so Viterbi only has
to run over the short stretches between such words.

Edge cases: null text counts as empty and has no spans; repeated rows get equal
spans; where no document of the sample holds a match, the model adds nothing.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapidary.llm import text_arrays as ta

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "model")
LEAST_VALUE, LEAST_ACCESS, LEAST_HEX = 6, 20, 24

#: About this many documents are learned from, chosen by a hash of their id.
TRAINING_DOCUMENTS = 20_000
#: At most so many segments with a secret, and as many without, train the model.
TRAINING_SEGMENTS = 2000
SEGMENT = 24
OUTSIDE, BEGIN, INSIDE = range(3)

_CUES = ("password", "passwd", "passphrase", "pwd", "secret", "token", "apikey", "api_key", "key", "credential", "auth")
_SHAPE_BITS = np.zeros(256, np.uint8)
for _bit, _bytes in enumerate((range(65, 91), range(97, 123), range(48, 58), b":=", b"\"'", b"+/_-", b".,;!?()",
                               [b for b in range(33, 256) if b > 127 or chr(b) in "#$%&*<>@[]\\^`{|}~"])):
    _SHAPE_BITS[list(_bytes)] = 1 << _bit
_LENGTHS = np.array([5, 9, 15, 23, 39])
_CUE_CLASS = 256 * (len(_LENGTHS) + 1)
_EDGE_CLASS = _CUE_CLASS + 1
_CLASSES = _EDGE_CLASS + 1
_TRIM = re.compile(rb"[A-Za-z0-9](?:.*[A-Za-z0-9=])?", re.S)


def _cue_codes() -> np.ndarray:
    words = [start + form + end for cue in _CUES for form in (cue, cue.title(), cue.upper())
             for start in ("", '"', "'") for end in ("", ":", "=", '":', "':", '"', "'")]
    raw = np.frombuffer(" ".join(words).encode(), np.uint8)
    return np.sort(ta.word_codes(raw, ta.word_starts(raw, np.array([0, len(raw)]))[0]))


_CUE_CODES = _cue_codes()
_CUE_SLOTS = np.zeros(1 << 16, bool)
_CUE_SLOTS[(_CUE_CODES & np.uint64(0xFFFF)).astype(np.int64)] = True


def pattern_spans(text: str, assigns: bool = True, hexes: bool = True) -> list[tuple[int, int, int]]:
    """Matches of the fixed patterns as (start, kind, end), in order."""
    spans = []
    if assigns:
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    if hexes:
        spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


@dataclass
class Block:
    """Some rows' bytes with their words' features and the patterns' matches."""

    raw: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    classes: np.ndarray  # of the word before, the word and the word after
    files: np.ndarray  # of each row: 0, 1 or 2 for no, few or many assignments
    spans: list[list[tuple[int, int, int]]]

    def points(self, row: int, byte: int) -> int:
        """Code points of the row before a byte of the block."""
        return len(self.raw[self.offsets[row]:byte].decode("utf-8", "replace"))


def read_block(data: np.ndarray, offsets: np.ndarray) -> Block:
    def per_row(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])

    starts, rows = ta.word_starts(data, offsets)
    shapes = np.bitwise_or.reduceat(_SHAPE_BITS[data], starts) if len(starts) else np.zeros(0, np.uint8)
    space = np.flatnonzero(ta.IS_SPACE[data])
    stops = np.concatenate((space, offsets[1:]))
    stops.sort()
    ends = stops[np.searchsorted(stops, starts, "right")] if len(starts) else starts
    own = shapes.astype(np.int64) + 256 * np.searchsorted(_LENGTHS, ends - starts)
    codes = ta.word_codes(data, starts)
    maybe = np.flatnonzero(_CUE_SLOTS[(codes & np.uint64(0xFFFF)).astype(np.int64)])
    own[maybe[np.isin(codes[maybe], _CUE_CODES)]] = _CUE_CLASS
    classes = np.full((3, len(own)), _EDGE_CLASS)
    classes[0, 1:], classes[1], classes[2, :-1] = own[:-1], own, own[1:]
    borders = rows[1:-1]
    classes[0, borders[borders < len(own)]] = _EDGE_CLASS
    classes[2, borders[borders > 0] - 1] = _EDGE_CLASS

    assigns = per_row((data == ord("=")) | (data == ord(":")))
    letters = np.isin(np.arange(256), list(b"0123456789abcdef"))[data]
    sums = np.concatenate(([0], np.cumsum(letters, dtype=np.int32)))
    runs = np.flatnonzero(sums[LEAST_HEX:] - sums[:-LEAST_HEX] == LEAST_HEX) if len(data) >= LEAST_HEX else []
    hexes = np.zeros(len(offsets), bool)
    hexes[np.searchsorted(offsets, runs, "right") - 1] = True
    raw = data.tobytes()
    spans: list[list[tuple[int, int, int]]] = []
    for row, (low, high) in enumerate(zip(offsets, offsets[1:])):
        text = raw[low:high]
        interesting = assigns[row] or hexes[row] or b"AKIA" in text
        spans.append(pattern_spans(text.decode(), bool(assigns[row]), bool(hexes[row])) if interesting else [])
    return Block(raw, offsets, starts, ends, rows, classes, np.digitize(assigns, (1, 4)), spans)


def word_tags(block: Block, row: int) -> np.ndarray:
    """The patterns' matches in a row as tags of its words."""
    low, high = block.rows[row:row + 2]
    tags = np.zeros(high - low, np.int8)
    text = block.raw[block.offsets[row]:block.offsets[row + 1]].decode()
    for start, _, end in block.spans[row]:
        first, last = (block.offsets[row] + len(text[:at].encode()) for at in (start, end))
        words = np.flatnonzero((block.ends[low:high] > first) & (block.starts[low:high] < last))
        tags[words] = INSIDE
        tags[words[:1]] = BEGIN
    return tags


@dataclass
class TagModel:
    """Weights of the field: by place and class of a word, by file, and between tags."""

    words: np.ndarray
    files: np.ndarray
    steps: np.ndarray

    def evidence(self, classes: np.ndarray, files: np.ndarray) -> np.ndarray:
        return self.words[0, classes[0]] + self.words[1, classes[1]] + self.words[2, classes[2]] + self.files[files]

    def secrets(self, classes: np.ndarray, files: np.ndarray, rows: np.ndarray) -> list[tuple[int, int]]:
        """Word ranges of secrets on the best path through every row."""
        score = self.evidence(classes, files)
        reach = 2 * (self.steps.max() - self.steps.min())
        unsure = score[:, 1:].max(1) + reach >= score[:, OUTSIDE]
        begins, ends = unsure.copy(), unsure.copy()
        begins[1:] &= ~unsure[:-1]
        ends[:-1] &= ~unsure[1:]
        inner = rows[(rows > 0) & (rows < len(unsure))]
        begins[inner], ends[inner - 1] = unsure[inner], unsure[inner - 1]
        found = []
        starts_row = np.isin(np.flatnonzero(begins), rows)
        for low, high, first in zip(np.flatnonzero(begins), np.flatnonzero(ends) + 1, starts_row):
            ends_row = high in rows[np.searchsorted(rows, high):][:1]
            tags = self._best_path(score[low:high], first, ends_row)
            at = 0
            while at < len(tags):
                stop = at + 1
                if tags[at] != OUTSIDE:
                    while stop < len(tags) and tags[stop] == INSIDE:
                        stop += 1
                    found.append((int(low) + at, int(low) + stop))
                at = stop
        return found

    def _best_path(self, score: np.ndarray, first: bool, last: bool) -> list[int]:
        best = score[0] + (0 if first else self.steps[OUTSIDE])
        back = []
        for own in score[1:]:
            ways = best[:, None] + self.steps
            back.append(ways.argmax(0))
            best = ways.max(0) + own
        tags = [int((best + (0 if last else self.steps[:, OUTSIDE])).argmax())]
        for step in reversed(back):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]


def train(classes: np.ndarray, files: np.ndarray, tags: np.ndarray, rounds: int = 80) -> TagModel:
    """Maximum likelihood by Adam. ``classes`` is (segments, length, 3), ``tags`` (segments, length)."""
    n, length = tags.shape
    weights = [np.zeros((3, _CLASSES, 3)), np.zeros((3, 3)), np.zeros((3, 3))]
    moments = [[np.zeros_like(w) for w in weights] for _ in range(2)]
    places = classes.transpose(2, 0, 1)
    truth = np.eye(3)[tags]
    pairs = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])

    def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
        top = x.max(axis, keepdims=True)
        return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)

    for step in range(1, rounds + 1):
        words, by_file, steps = weights
        score = sum(words[k][places[k]] for k in range(3)) + by_file[files][:, None]
        ahead, behind = np.empty_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, length):
            ahead[:, t] = score[:, t] + log_sum(ahead[:, t - 1, :, None] + steps, 1)
        for t in range(length - 2, -1, -1):
            behind[:, t] = log_sum(steps + (score[:, t + 1] + behind[:, t + 1])[:, None], 2)
        total = log_sum(ahead[:, -1], 1)
        error = truth - np.exp(ahead + behind - total[:, None, None])
        expected = np.exp(ahead[:, :-1, :, None] + steps + (score + behind)[:, 1:, None] - total[:, None, None, None]).sum((0, 1))
        by_word = np.stack([np.stack([np.bincount(places[k].ravel(), error[..., tag].ravel(), _CLASSES) for tag in range(3)], 1)
                            for k in range(3)])
        by_row = np.stack([np.bincount(files, error[..., tag].sum(1), 3) for tag in range(3)], 1)
        for w, g, m, v in zip(weights, (by_word, by_row, pairs - expected), *moments):
            g = g / n - 1e-4 * w
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w += 0.2 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
    return TagModel(*weights)


def _segments(docs: DataFrame) -> DataFrame:
    """Training segments: around each document's first match, or from a place set by its length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = ta.text_bytes(batch.column("text"))
            out = []
            for low, high in ta.row_blocks(offsets):
                block = read_block(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
                for row in range(high - low):
                    begin, end = block.rows[row:row + 2]
                    if end - begin < SEGMENT:
                        continue
                    tags = word_tags(block, row) if block.spans[row] else np.zeros(end - begin, np.int8)
                    at = int(np.argmax(tags > 0)) - SEGMENT // 3 if tags.any() else int(end * 7919 % (end - begin))
                    at = min(max(0, at), end - begin - SEGMENT)
                    part = slice(begin + at, begin + at + SEGMENT)
                    out.append((int(block.files[row]), block.classes[:, part].T.astype("<i4").tobytes(),
                                tags[at:at + SEGMENT].tobytes()))
            yield pa.RecordBatch.from_pylist([dict(zip(("file", "classes", "tags"), row)) for row in out], pa.schema(
                {"file": pa.int64(), "classes": pa.binary(), "tags": pa.binary()}))

    return docs.select("text").mapInArrow(cut, "file long, classes binary, tags binary")


def learn_tags(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> TagModel | None:
    """Train on a bounded sample; None if it has no match to learn from."""
    share = documents / max(documents, docs.count())
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    # In an order that has nothing to do with what they hold, so that each cut is a fair sample.
    rows = sorted((tuple(row) for row in _segments(sample).collect()), key=lambda row: (crc32(row[1]), row))
    secret = [row for row in rows if any(row[2])]
    if not secret:
        return None
    clean = [row for row in rows if not any(row[2])]
    rows = secret[:TRAINING_SEGMENTS] + clean[:TRAINING_SEGMENTS]
    classes = np.array([np.frombuffer(row[1], "<i4").reshape(SEGMENT, 3) for row in rows])
    return train(classes, np.array([row[0] for row in rows]), np.array([np.frombuffer(row[2], np.int8) for row in rows]))


def _model_spans(block: Block, model: TagModel) -> dict[int, list[tuple[int, int, int]]]:
    """The model's spans by row, without those that touch a pattern's match."""
    out: dict[int, list[tuple[int, int, int]]] = {}
    files = np.repeat(block.files, np.diff(block.rows))
    for first, last in model.secrets(block.classes, files, block.rows):
        row = int(np.searchsorted(block.rows, first, "right")) - 1
        begin = int(block.starts[first])
        core = _TRIM.search(block.raw[begin:block.ends[last - 1]])
        if core:
            start, end = (block.points(row, begin + at) for at in core.span())
            if all(end <= s or start >= e for s, _, e in block.spans[row]):
                out.setdefault(row, []).append((start, 3, end))
    return out


def find_secrets(docs: DataFrame, model: TagModel | None) -> DataFrame:
    """One row per document: counts by kind, a digest of the patterns' spans, and all spans.

    Spans are written as kind:start:end in code points, end exclusive.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def joined(spans: list[tuple[int, int, int]]) -> str:
        return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = ta.text_bytes(batch.column("text"))
            counts, digests, texts = [], [], []
            for low, high in ta.row_blocks(offsets):
                block = read_block(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
                more = _model_spans(block, shared.value) if shared.value and len(block.starts) else {}
                for row, spans in enumerate(block.spans):
                    counts.append([sum(kind == k for _, kind, _ in spans) for k in range(3)])
                    digests.append(hashlib.sha256(joined(spans).encode()).hexdigest())
                    texts.append(joined(spans + more.get(row, [])))
            columns = np.array(counts, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns), pa.array(digests, pa.string()), pa.array(texts, pa.string())],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the folder's documents, by pattern and by a model trained on them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return find_secrets(docs, learn_tags(docs))
