"""Static binary-fuse filters: about 9 bits a key, no false negatives, 1 in 256 false positives.

The layout follows Graf and Lemire, "Binary Fuse Filters" (2022): a key has one slot in each of
three neighbouring segments, and the bytes in its slots combine to its fingerprint.
"""

from __future__ import annotations

import struct

import numpy as np

from sluice.llm.words import mix

_HEAD = struct.Struct("<QII")


def _slots(hashes: np.ndarray, segment: int, count: int) -> np.ndarray:
    """The three slots of every hash, one row each."""
    first = ((hashes >> np.uint64(32)) * np.uint64(count * segment)) >> np.uint64(32)
    mask = np.uint64(segment - 1)
    second = (first + np.uint64(segment)) ^ ((hashes >> np.uint64(18)) & mask)
    third = (first + np.uint64(2 * segment)) ^ (hashes & mask)
    return np.stack([first, second, third]).astype(np.int64)


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint64(32))).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """A filter over 64-bit ``keys``; repeated keys count once, and no keys give a filter too."""
    keys = np.unique(keys.astype(np.uint64, copy=False))
    n = max(len(keys), 2)
    segment = 1 << max(2, int(np.log(n) / np.log(3.33) + 2.25))
    space = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n))
    for seed in range(1000):
        count = max(1, int(np.ceil(space * (1 + seed / 50) / segment)) - 2)
        hashes = mix(keys + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64))
        slots = _slots(hashes, segment, count)
        order = _peel(slots, (count + 2) * segment)
        if order is not None:
            table = np.zeros((count + 2) * segment, dtype=np.uint8)
            prints = _fingerprints(hashes)
            for rows, own in reversed(order):  # the own slots of one round do not touch its other keys
                others = table[slots[0, rows]] ^ table[slots[1, rows]] ^ table[slots[2, rows]] ^ table[own]
                table[own] = prints[rows] ^ others
            return _HEAD.pack(seed, segment, count) + table.tobytes()
    raise ValueError("no filter found for these keys")


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, slots that only they use at that time), or None if some keys remain."""
    degree = np.bincount(slots.ravel(), minlength=size)
    sums = np.zeros(size, dtype=np.int64)  # of the keys in a slot: the key itself once it is alone
    for row in slots:
        np.add.at(sums, row, np.arange(slots.shape[1]))
    rounds, left = [], slots.shape[1]
    alone = np.flatnonzero(degree == 1)
    while len(alone):
        rows, at = np.unique(sums[alone], return_index=True)
        rounds.append((rows, alone[at]))
        left -= len(rows)
        touched = slots[:, rows]
        np.subtract.at(degree, touched.ravel(), 1)
        np.subtract.at(sums, touched.ravel(), np.tile(rows, 3))
        touched = np.unique(touched)
        alone = touched[degree[touched] == 1]
    return rounds if left == 0 else None


def contains(data: bytes, keys: np.ndarray) -> np.ndarray:
    """True for every key of the filter, and for about one in 256 of the others."""
    seed, segment, count = _HEAD.unpack_from(data)
    table = np.frombuffer(data, np.uint8, offset=_HEAD.size)
    hashes = mix(keys.astype(np.uint64, copy=False) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64))
    slots = _slots(hashes, segment, count)
    return table[slots[0]] ^ table[slots[1]] ^ table[slots[2]] == _fingerprints(hashes)
