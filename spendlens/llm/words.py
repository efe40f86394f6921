"""Vectorized word splitting and hashing of Arrow text columns.

A word is a run of bytes other than space and the control characters 9 to 13;
A-Z count as a-z.  Words become 64-bit polynomial hashes computed from running
sums over the UTF-8 bytes, so a batch needs no Python loop over its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 256_000

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[65:91] = _CODES[97:123]
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones((2, 0), np.uint64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offsets into them; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def row_chunks(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``most`` bytes of text; a longer text stands alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(ends):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield start, stop
        start = stop


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers_to(n: int) -> np.ndarray:
    global _powers
    if _powers.shape[1] < n:
        size = max(n, CHUNK_BYTES)
        _powers = np.ones((2, size), np.uint64)
        for row, base in zip(_powers, (_BASE, pow(_BASE, -1, 2**64)), strict=True):
            row[1:] = base
            np.cumprod(row, out=row)
    return _powers


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word, and for each row the index of its first word (with the total at the end)."""
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    word = ~_SPACE[data]
    opens = np.zeros(n + 1, bool)
    opens[offsets] = True
    begins, closes = word.copy(), word.copy()
    begins[1:] &= ~word[:-1] | opens[1:n]
    closes[:-1] &= ~word[1:] | opens[1:n]
    start, end = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    up, down = _powers_to(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[data] * up[:n], out=total[1:])
    return mixed((total[end] - total[start]) * down[start]), np.searchsorted(start, offsets)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; of the whole sequence if it is shorter."""
    width = min(width, len(words))
    if not width:
        return words
    out = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        out = mixed(out + words[k:len(words) - width + 1 + k] + np.uint64(k + 1))
    return mixed(out + np.uint64(width))
