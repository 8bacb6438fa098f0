"""Numpy views of Arrow text columns: words, fingerprints and runs, a batch at a time.

A column is handled as one byte array plus the offsets of its rows, so that
the work per word or per byte stays inside numpy. Words are maximal runs of
bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``).

Fingerprints are 64-bit polynomial hashes over a random byte table, so equal
strings always agree, and a window's fingerprint follows from its parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(SPACES)] = True

_random = np.random.default_rng(20240501)
_BYTE_CODE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_CODE = np.where(IS_SPACE, np.uint64(0), _BYTE_CODE)
_BASE = 0x9E3779B97F4A7C15 | 5
_STEP = np.uint64(0xD1342543DE82EF95)
BLOCK_BYTES = 1 << 20


def text_bytes(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and the n + 1 offsets of its rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = column.chunk(0) if column.num_chunks else pa.array([], pa.string())
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


_powers = [np.ones(1, np.uint64)] * 2


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for ``n`` positions or more.

    One pair of tables serves all lengths; it grows when a longer text comes.
    """
    if n > len(_powers[0]):
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            row = np.full(1 << int(n).bit_length(), base, np.uint64)
            row[0] = 1
            _powers[k] = np.multiply.accumulate(row, out=row)
    return _powers[0], _powers[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start, and for each row (plus one) the number of words before it."""
    if len(data) == 0:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    solid = ~IS_SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    rows = offsets[offsets < len(data)]
    begins[rows] = solid[rows]
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, offsets)


def word_codes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each word."""
    out = np.empty(len(starts), np.uint64)
    edges = [0]
    while edges[-1] < len(starts):
        edges.append(max(edges[-1] + 1, int(np.searchsorted(starts, starts[edges[-1]] + BLOCK_BYTES))))
    for low, high in zip(edges, edges[1:]):
        begin = starts[low]
        end = starts[high] if high < len(starts) else len(data)
        part = _WORD_CODE[data[begin:end]]
        up, down = powers(len(part))
        part *= up[:len(part)]
        own = starts[low:high] - begin
        out[low:high] = np.add.reduceat(part, own) * down[own]
    return mix(out)


def window_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """Fingerprints of every run of ``width`` consecutive words, across row borders too."""
    n = len(codes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = codes[:n].copy()
    for k in range(1, width):
        out *= _STEP
        out += codes[k:k + n]
    return mix(out)


def inside_rows(word_rows: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` words: does it lie within one row?"""
    total = int(word_rows[-1])
    n = max(0, total - width + 1)
    inside = np.ones(n, bool)
    for k in range(1, width):
        borders = word_rows[1:-1] - k
        inside[borders[(borders >= 0) & (borders < n)]] = False
    return inside


def byte_prefix(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_codes`` takes fingerprints of byte ranges."""
    out = np.zeros(len(data) + 1, np.uint64)
    part = _BYTE_CODE[data]
    part *= powers(len(data))[0][:len(data)]
    np.cumsum(part, out=out[1:])
    return out


def span_codes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of the byte ranges [start, end)."""
    return mix((prefix[ends] - prefix[starts]) * powers(len(prefix))[1][starts])


def covered(starts: np.ndarray, width: int, total: int) -> np.ndarray:
    """Which of ``total`` positions lie in a window [start, start + width)."""
    change = np.zeros(total + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + width, total), -1)
    return np.cumsum(change[:-1]) > 0


def row_blocks(offsets: np.ndarray, size: int = BLOCK_BYTES, rows: int = 1 << 14) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``size`` bytes each, one row at least and ``rows`` at most."""
    low, n = 0, len(offsets) - 1
    while low < n:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        high = min(high, low + rows, n)
        yield low, high
        low = high
