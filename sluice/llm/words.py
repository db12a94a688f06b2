"""Vectorised word hashing over Arrow text columns, shared by the shingle-based operators.

A word is a maximal run of bytes outside space, tab, line feed, vertical tab, form feed and
carriage return. All words of a batch are hashed at once from one running sum, so the cost per
byte is a few numpy passes and no Python loop runs over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed together; one longer text forms a slice of its own.
SLICE_BYTES = 4 << 20

_GAP = np.zeros(256, dtype=bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True
#: Bytes between words of ASCII letters, digits and all characters beyond ASCII.
PUNCTUATION = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 2**64)
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next batch."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = np.cumprod(steps, dtype=np.uint64)
        if n <= SLICE_BYTES + 1:
            _POWERS[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective finaliser that spreads every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive texts: ``hashes``, byte ``starts`` and ``ends`` (exclusive) in
    ``data``, and ``first``, where text i owns words ``first[i]:first[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def left(self) -> np.ndarray:
        """How many words of its text remain at each word, itself included."""
        counts = np.diff(self.first)
        return np.repeat(self.first[1:], counts) - np.arange(len(self.hashes))


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets between its values; null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes give equal hashes wherever they stand."""
    n = len(data)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((_LOWER_CODES if lower else _CODES)[data] * _powers(_BASE, n + 1)[:n], out=total[1:])
    return mix((total[ends] - total[starts]) * _powers(_UNBASE, n + 1)[starts])


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False, gap: np.ndarray = _GAP) -> Words:
    """All words of the texts; ``lower`` hashes A-Z as a-z, ``gap`` marks the bytes between words."""
    n = len(data)
    inside = ~gap[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    before = np.empty(n, dtype=bool)
    before[:1] = False
    before[1:] = inside[:-1]
    after = np.empty(n, dtype=bool)
    after[-1:] = False
    after[:-1] = inside[1:]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(data, offsets, hash_spans(data, starts, ends, lower), starts, ends, np.searchsorted(starts, offsets))


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``size`` bytes: first row, last row (exclusive), bytes, offsets."""
    data, offsets = utf8(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def grams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the ``size`` words from each word on (fewer at a text's end), and ``left``."""
    left, total = words.left(), np.zeros(len(words.hashes), dtype=np.uint64)
    for step in range(size):
        part = np.zeros_like(total)
        part[:len(total) - step] = words.hashes[step:] * np.uint64(pow(_BASE, step + 1, 2**64))
        total += np.where(left > step, part, np.uint64(0))
    return mix(total), left


def shingle_sets(words: Words, size: int = 5) -> Iterator[np.ndarray]:
    """For each text its sorted distinct shingles; a text of fewer words has one, all its words."""
    hashes, left = grams(words, size)
    first = words.first
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a <= size:
            yield hashes[a:min(b, a + 1)]
        else:
            found = np.sort(hashes[a:b - size + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
