"""Sliding-window 64-bit SimHash, and an index for searching fingerprints by Hamming distance."""

import math
from itertools import combinations

import numpy as np

from trackside.llm.arrays import sizes_to_offsets, concat_ranges, run_offsets

# The (shift, width) in bits of each block of a fingerprint.
_BLOCKS = [(0, 22), (22, 21), (43, 21)]


class SlidingSimHash:
    """SimHash over sliding windows of hashed features, with each bit set by majority vote.

    One prefix sum per bit supports every window size. The counters are packed into 64-bit words;
    carries between adjacent counters cancel out when two prefix sums are subtracted.
    """

    def __init__(self, features: np.ndarray, max_window_size: int):
        self._count_type = np.min_scalar_type(max_window_size)
        bits = np.unpackbits(features.view(np.uint8)).astype(
            self._count_type, copy=False
        )
        packed = bits.reshape(-1, 64).view(np.uint64)
        self._sums = np.zeros((len(features) + 1, packed.shape[1]), np.uint64)
        np.cumsum(packed, axis=0, out=self._sums[1:])

    def windows(self, size: int) -> np.ndarray:
        """Return the fingerprint of every complete window of ``size`` features."""
        counts = (self._sums[size:] - self._sums[:-size]).view(self._count_type)
        return np.packbits(counts > size // 2).view(np.uint64)


class HammingIndex:
    """Exact Hamming radius search using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Fingerprints are split into three blocks, and each block is indexed under all values within a
    small radius of it. Those radii, each plus one, sum to more than ``radius``. A pair that exceeds
    the radius in every block therefore exceeds it overall, so there are no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._blocks = [
            _BlockIndex(fingerprints, *block) for block in _blocks_with_radii(radius)
        ]

    @staticmethod
    def most_bytes(n_fingerprints: int, radius: int) -> int:
        """Return an upper bound on index memory: the bitmaps plus one entry per indexed value."""
        return sum(
            2**width // 4
            + 8
            * n_fingerprints
            * sum(math.comb(width, n) for n in range(block_radius + 1))
            for _, width, block_radius in _blocks_with_radii(radius)
        )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and stored fingerprint indices of each distinct pair within the radius."""
        pairs = []
        for block in self._blocks:
            query_indices, stored_indices = block.candidates(queries)
            distances = np.bitwise_count(
                queries.take(query_indices) ^ self._fingerprints.take(stored_indices)
            )
            matches = np.flatnonzero(distances <= self._radius)
            pairs.append(
                query_indices[matches] * len(self._fingerprints)
                + stored_indices[matches]
            )
        return np.divmod(np.unique(np.concatenate(pairs)), len(self._fingerprints))


def _blocks_with_radii(radius: int) -> list[tuple[int, int, int]]:
    active_blocks = enumerate(_BLOCKS[: radius + 1])
    return [(*block, (radius - i) // len(_BLOCKS)) for i, block in active_blocks]


class _BlockIndex:
    """Lookup table for one block. An occupancy bitmap keeps lookups within the CPU cache."""

    def __init__(self, fingerprints: np.ndarray, shift: int, width: int, radius: int):
        self._shift, self._mask = shift, 2**width - 1
        bits = [1 << bit for bit in range(width)]
        flip_masks = np.array(
            [sum(subset) for n in range(radius + 1) for subset in combinations(bits, n)]
        )
        values = (self._values(fingerprints)[:, None] ^ flip_masks).ravel()
        order = np.argsort(values)
        self._stored = (order // len(flip_masks)).astype(
            np.min_scalar_type(len(fingerprints))
        )
        self._offsets = run_offsets(values[order]).astype(np.int32)
        is_occupied = np.zeros(2**width, bool)
        is_occupied[values] = True
        self._bitmap = np.packbits(is_occupied).view(">u8").astype(np.uint64)
        self._before = sizes_to_offsets(np.bitwise_count(self._bitmap)).astype(np.int32)

    def candidates(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values = self._values(queries)
        prefix_bits = self._bitmap.take(values >> 6) >> (~values & 63).view(np.uint64)
        query_indices = np.flatnonzero((prefix_bits & np.uint64(1)).astype(bool))
        slots = self._before.take(values.take(query_indices) >> 6)
        slots += np.bitwise_count(prefix_bits.take(query_indices))
        starts = self._offsets.take(slots - 1)
        sizes = self._offsets.take(slots) - starts
        return np.repeat(query_indices, sizes), self._stored.take(
            concat_ranges(starts, sizes)
        )

    def _values(self, fingerprints: np.ndarray) -> np.ndarray:
        return (fingerprints.view(np.int64) >> self._shift) & self._mask
