"""Vectorized 64-bit rolling hashes of words and word n-grams for batches of texts, using NumPy."""

import sys
from collections.abc import Sequence

import numpy as np
import xxhash

from trackside.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    splitmix64,
)

_HASH_BASE = 0xD1342543DE82EF95
# Polynomial hashes modulo 2**64 have known collisions on long inputs, so those use xxHash.
_MAX_ROLLING_HASH_LENGTH = 128


class RollingHash:
    """Polynomial rolling hash that uses a prefix sum to hash slices in constant time."""

    def __init__(self, values: np.ndarray):
        self._values = values
        self._powers = np.full(len(values) + 1, _HASH_BASE, np.uint64)
        np.cumprod(self._powers, out=self._powers)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.multiply(values, self._powers[:-1], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)
        self._unshift = np.uint64(pow(_HASH_BASE, -len(values), 2**64))

    def between(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a position-independent hash for each ``[start, stop)`` slice."""
        shifted = (self._sums[stops] - self._sums[starts]) * self._powers[::-1][starts]
        lengths = (stops - starts).astype(np.uint64)
        hashes = splitmix64(shifted * self._unshift + lengths)
        for i in np.flatnonzero(lengths > _MAX_ROLLING_HASH_LENGTH):
            hashes[i] = xxhash.xxh3_64_intdigest(self._values[starts[i] : stops[i]])
        return hashes


def non_whitespace_alphabet() -> np.ndarray:
    """Return a word-character mask that excludes only ASCII whitespace (0x09-0x0D and space)."""
    is_word_char = np.ones(sys.maxunicode + 1, bool)
    is_word_char[[*range(0x09, 0x0E), 0x20]] = False
    return is_word_char


def alphanumeric_alphabet() -> np.ndarray:
    """Return an alphanumeric word-character mask, so punctuation and symbols also split words."""
    return np.char.isalnum(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))


class Words:
    """The flattened words of a batch of texts. A word is a run of characters in ``alphabet``."""

    def __init__(self, texts: Sequence[str], alphabet: np.ndarray):
        joined = "\n".join([*texts, ""])
        self.characters = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        self.text_offsets = sizes_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        boundaries = np.flatnonzero(
            np.diff(alphabet.take(self.characters), prepend=False)
        )
        self.starts = boundaries[0::2]
        self.stops = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)
        self.owners = parent_indices(self.counts)
        self.of_characters = RollingHash(self.characters)
        self._of_words = RollingHash(
            self.of_characters.between(self.starts, self.stops)
        )

    def __len__(self) -> int:
        return len(self.starts)

    def fits(self, positions: np.ndarray, n: int) -> np.ndarray:
        """Return whether the n-gram starting at each position lies within a single text."""
        return positions + n <= self.offsets[self.owners[positions] + 1]

    def grams(self, positions: np.ndarray, n: int | np.ndarray) -> np.ndarray:
        """Return the hash of the n-gram starting at each position."""
        return self._of_words.between(positions, positions + n)

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram hashes and per-text offsets. Texts under ``n`` words yield one shingle."""
        widths = np.clip(self.counts, 1, n)
        sizes = self.counts - widths + 1
        hashes = self.grams(
            concat_ranges(self.offsets[:-1], sizes), np.repeat(widths, sizes)
        )
        return hashes, sizes_to_offsets(sizes)
