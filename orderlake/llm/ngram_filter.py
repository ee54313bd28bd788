"""A log-frequency Bloom filter: quantised counts of word pairs in a few bits each.

A key whose count has level n (the whole part of its binary logarithm) is put into the
filters of levels 0 to n. Probing goes up from level 0 until a filter lacks the key, so a
stored key never comes out below its level, and a chance hit at one level needs another for the next.
"""

from __future__ import annotations

import numpy as np

BITS_PER_KEY = 12
HASHES = 6
PROBED_AT_ONCE = 1 << 16


def quantised(counts: np.ndarray) -> np.ndarray:
    """Level of each count: the whole part of its binary logarithm."""
    return np.frexp(counts.astype(np.float64))[1] - 1


def _spots(keys: np.ndarray, level: int, sizes: np.ndarray) -> np.ndarray:
    """HASHES bit positions for each key at a level, below its filter's size."""
    mixed = (keys ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    step = (mixed >> np.uint64(20)) | np.uint64(1)
    return (mixed + np.arange(HASHES, dtype=np.uint64)[:, None] * step) % sizes


def level_filter(keys: np.ndarray, level: int) -> bytes:
    """A Bloom filter of the keys whose quantised count reaches ``level``."""
    size = max(64, -(-len(keys) * BITS_PER_KEY // 8) * 8)
    bits = np.zeros(size, bool)
    bits[_spots(keys, level, np.uint64(size)).ravel()] = True
    return np.packbits(bits, bitorder="little").tobytes()


class CountFilter:
    """The filters of neighbouring buckets, at all their levels."""

    def __init__(self, parts: list[tuple[int, int, bytes]], first: int, buckets: int) -> None:
        """``parts``: (bucket, level, filter) of the ``buckets`` buckets from ``first`` on."""
        self._levels = []
        for level in range(max((level for _, level, _ in parts), default=-1) + 1):
            starts, sizes, held, end = np.zeros(buckets, np.uint64), np.zeros(buckets, np.uint64), [], 0
            for bucket, _, bits in sorted(p for p in parts if p[1] == level):
                starts[bucket - first], sizes[bucket - first] = end, 8 * len(bits)
                held.append(np.frombuffer(bits, np.uint8))
                end += 8 * len(bits)
            self._levels.append((starts, sizes, np.concatenate(held)))
        self._first = first

    def least_counts(self, keys: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """The smallest count of each key's level; 0 for keys not found."""
        parts = [slice(at, at + PROBED_AT_ONCE) for at in range(0, len(keys), PROBED_AT_ONCE)]
        return np.concatenate([np.empty(0), *(self._probed(keys[p], buckets[p]) for p in parts)])

    def _probed(self, keys: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(keys))
        left = np.arange(len(keys))
        for level, (starts, sizes, held) in enumerate(self._levels):
            bucket = buckets[left] - self._first
            left, bucket = left[sizes[bucket] > 0], bucket[sizes[bucket] > 0]
            spots = _spots(keys[left], level, sizes[bucket]) + starts[bucket]
            bits = held[spots >> np.uint64(3)] >> (spots & np.uint64(7)).astype(np.uint8)
            left = left[(bits & 1).all(axis=0)]
            counts[left] = 2.0**level
        return counts
