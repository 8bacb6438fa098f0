"""Packing of tokenised documents into training sequences of several lengths.

Every task tokenises its documents and packs them in blocks:

* full windows of the longest length are cut from long documents first;
* what remains of each document goes to the shortest tier that holds it;
* each tier's windows start with one of its own documents, longest tier
  first, and the gap is filled with the largest shorter documents that fit;
* only when none fits is a document cut, so windows end up exactly full;
* what a block cannot fill is carried into the next one, so at most one
  sequence per task needs padding.

Windows are then dealt to step groups so that each group has about the same
attention cost. No shuffle is needed, and a task holds one block at a time.

Edge cases: null text counts as empty and an empty document is its closing
token alone; null ids are kept; repeated rows are packed separately.
"""

from __future__ import annotations

import heapq
import os
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

TIERS = (512, 1024, 2048, 4096)
END_TOKEN = 2
BLOCK_TOKENS = 1 << 20
STEP_TOKENS = 1 << 16
CACHED_WORDS = 400_000
#: Characters that the tokenizer always separates from letters before them.
_TAIL = ".,;:!?*#$%&|"

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long, sequence_tokens long, step_group long, token_ids array<int>")


class WordTokenizer(dict):
    """Token ids of texts, word by word, for tokenizers that drop white space.

    Such a tokenizer gives a text the ids of its words in turn, so each
    distinct word is encoded once and then looked up here, as little-endian
    32-bit numbers. Words of plain letters go straight to the tokenizer's
    model, which is several times faster than encoding them as texts; other
    words are encoded as texts.
    """

    def __init__(self, definition: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        alphabet = ByteLevel(add_prefix_space=False, use_regex=False)
        letters = {c: alphabet.pre_tokenize_str(c.lower())[0][0] for c in map(chr, range(256)) if c.isalpha()}
        # Only letters whose own encoding the model reproduces are taken for plain.
        self._letters = {ord(c): to for c, to in letters.items() if self._plain(to) == self._encode(c)}
        self._tails: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<i4").tobytes()

    def _plain(self, letters: str) -> bytes:
        return b"".join([token.id.to_bytes(4, "little") for token in self._model.tokenize(letters)])

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        core = text.rstrip(_TAIL)
        if core.isalpha() and all(map(self._letters.__contains__, map(ord, core))):
            tail = text[len(core):]
            if tail not in self._tails:
                self._tails[tail] = self._encode(tail) if tail else b""
            # Letters of either case have the same tokens, so each word is kept once for all its forms.
            plain = core.lower().encode()
            ids = self._plain(core.translate(self._letters)) if plain == word else self[plain] + self._tails[tail]
        else:
            ids = self._encode(text)
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> np.ndarray:
        for cache in (self, self._tails):
            if len(cache) > CACHED_WORDS:
                cache.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, text.split())), "<i4")


class Packer:
    """Packs documents, given as (key, number of tokens), into windows; see the module's text."""

    def __init__(self, tiers: tuple[int, ...] = TIERS):
        self.tiers = tuple(sorted(tiers))
        self.rest: list[tuple[int, int, int]] = []  # (length, key, start), by length
        self.whole: list[tuple[int, list[tuple[int, int, int]]]] = []

    def add(self, key: int, tokens: int) -> None:
        longest, start = self.tiers[-1], 0
        while tokens - start >= longest:
            self.whole.append((longest, [(longest, key, start)]))
            start += longest
        if tokens > start:
            insort(self.rest, (tokens - start, key, start))

    def _fill(self, size: int, first: tuple[int, int, int]) -> list[tuple[int, int, int]]:
        """A window that begins with ``first`` and is filled from what is no longer than its gap."""
        window, gap, rest = [first], size - first[0], self.rest
        while gap and rest:
            at = bisect_right(rest, (gap, float("inf"), 0)) - 1
            if at >= 0:
                window.append(rest.pop(at))
                gap -= window[-1][0]
            else:
                length, key, start = rest.pop(0)
                window.append((gap, key, start))
                insort(rest, (length - gap, key, start + gap))
                gap = 0
        return window

    def windows(self, last: bool) -> list[tuple[int, list[tuple[int, int, int]]]]:
        """The full windows so far, as (size, pieces); with ``last``, all of them."""
        out, self.whole = self.whole, []
        left = sum(r[0] for r in self.rest)
        for size, below in zip(self.tiers[::-1], (*self.tiers[-2::-1], 0)):
            while self.rest and self.rest[-1][0] > below and left >= size:
                window = self._fill(size, self.rest.pop())
                out.append((size, window))
                left -= size
        while last and self.rest:
            size = next((t for t in self.tiers[::-1] if t <= left), self.tiers[0])
            window = self._fill(size, self.rest.pop())
            used = sum(p[0] for p in window)
            out.append((used, window))
            left -= used
        return out


def step_groups(sizes: list[int], step_tokens: int) -> list[int]:
    """Deal windows to groups so that the groups' attention costs come out alike."""
    groups = [(0, g) for g in range(max(1, round(sum(sizes) / step_tokens)))]
    out = [0] * len(sizes)
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        cost, group = groups[0]
        out[k] = group
        heapq.heapreplace(groups, (cost + sizes[k] ** 2, group))
    return out


_tokenizers: dict[int, WordTokenizer] = {}


def pack_documents(docs: DataFrame, tokenizer_json: str, tiers: tuple[int, ...] = TIERS,
                   with_ids: bool = True) -> DataFrame:
    """One row per piece of a document in a sequence.

    ``tokenizer_json`` is the tokenizer's definition, one that drops white
    space. ``start`` is the piece's first token in its document, ``offset``
    its place in the sequence, ``sequence_tokens`` the sequence's length
    without padding. ``token_ids`` is null unless ``with_ids``.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = zlib.crc32(definition.value.encode())
        if key not in _tokenizers:
            _tokenizers[key] = WordTokenizer(definition.value)
        tokenizer = _tokenizers[key]
        # Numbers stay unique because each task has a range of its own.
        base = TaskContext.get().partitionId() << 36
        packer, held, number, group = Packer(tiers), {}, 0, 0
        count = waiting = 0

        def flush(last: bool) -> pa.RecordBatch:
            nonlocal number, group
            windows = packer.windows(last)
            groups = step_groups([size for size, _ in windows], STEP_TOKENS)
            rows = []
            for (size, window), step in zip(windows, groups):
                offset = 0
                for length, doc, start in window:
                    doc_id, ids = held[doc]
                    own = ids[start:start + length]
                    rows.append((doc_id, start, length, zlib.crc32(own.tobytes()), len(ids), base + number, offset,
                                 size, base + group + step, own if with_ids else None))
                    offset += length
                number += 1
            group += max(groups, default=-1) + 1
            kept = {doc for _, doc, _ in packer.rest}
            for doc in held.keys() - kept:
                del held[doc]
            columns = list(zip(*rows)) or [()] * 10
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns[:9]] + [pa.array(columns[9], pa.list_(pa.int32()))],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset",
                 "sequence_tokens", "step_group", "token_ids"])

        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts):
                ids = np.append(tokenizer.encode(text or b""), np.array([END_TOKEN], "<i4"))
                held[count] = doc_id, ids
                packer.add(count, len(ids))
                count += 1
                waiting += len(ids)
                if waiting >= BLOCK_TOKENS:
                    yield flush(False)
                    waiting = 0
        yield flush(True)

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Pack the folder's documents into sequences of at most 4096 tokens; one row per piece."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack_documents(docs, read_tokenizer(tokenizer_folder), with_ids=False).drop("token_ids")


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's definition; the folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
