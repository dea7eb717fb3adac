"""Shingle sets, MinHash signatures, and Bayesian pruning of candidate pairs."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np

from trackside.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    run_offsets,
    splitmix64,
)
from trackside.llm.words import Words

SIGNATURE_TYPE = np.dtype("<u2")
_SHINGLE_BATCH_SIZE = 2**12


@dataclass(frozen=True)
class JoinRules:
    """Match threshold and LSH parameters for the similarity join.

    Two texts become a candidate pair if they agree on all values in any band. With the defaults,
    the false negative rate is 8 in a million for a pair exactly at the threshold, and 2 in 100
    million at a similarity of 0.85. A lower threshold needs more bands or fewer values per band.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 32
    values_per_band: int = 5
    values_per_step: int = 32
    tolerance: float = 1e-6

    @property
    def n_values(self) -> int:
        """The length of a signature."""
        return self.n_bands * self.values_per_band


def shingle_sets(
    texts: Sequence[str], alphabet: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct case-folded shingles as sorted 64-bit hashes, with offsets."""
    shingles, offsets = Words([text.casefold() for text in texts], alphabet).shingles(
        n_words
    )
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = np.zeros(len(shingles) + 1, bool)
    is_first[run_offsets(shingles)] = is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def minhash_signatures(
    shingles: np.ndarray, starts: np.ndarray, n_values: int
) -> np.ndarray:
    """Compute a MinHash signature per non-empty set. 16 bits suffice to distinguish the minima."""
    multipliers = splitmix64(np.arange(n_values)).astype(np.uint32) | np.uint32(1)
    hashes32 = shingles.astype(np.uint32)
    permuted = np.empty_like(hashes32)
    minima = np.empty((n_values, len(starts)), np.uint32)
    for multiplier, row in zip(multipliers, minima, strict=True):
        np.minimum.reduceat(
            np.multiply(hashes32, multiplier, out=permuted), starts, out=row
        )
    return np.ascontiguousarray(minima.T, SIGNATURE_TYPE)


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each band of each signature to a 64-bit key."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    return bands @ splitmix64(np.arange(bands.shape[2]))


def probability_above_threshold(
    threshold: float, n_equal: int, n_compared: int
) -> float:
    """Return the posterior probability that the similarity is at least ``threshold``.

    With a uniform prior, the posterior is a beta distribution whose tail is a binomial sum.
    """
    n = n_compared + 1
    terms = (
        math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
        for k in range(n + 1)
    )
    return sum(islice(terms, n_equal + 1))


class BayesianPruner:
    """Compares signatures incrementally and prunes pairs that are unlikely to reach the threshold.

    Implements BayesLSH-Lite (Satuluri and Parthasarathy, 2012). The minimum number of equal values
    needed to keep the posterior above the tolerance is precomputed for each step.
    """

    def __init__(self, rules: JoinRules):
        self._steps = []
        for start in range(0, rules.n_values, rules.values_per_step):
            stop = min(start + rules.values_per_step, rules.n_values)
            passing_counts = (
                n_equal
                for n_equal in range(stop)
                if probability_above_threshold(rules.threshold, n_equal, stop)
                >= rules.tolerance
            )
            self._steps.append((slice(start, stop), next(passing_counts, stop)))

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs of row indices into ``signatures`` that may still reach the threshold."""
        n_equal = np.zeros(len(left), np.int32)
        for columns, min_equal in self._steps:
            chunk = signatures[:, columns]
            n_equal += (chunk[left] == chunk[right]).sum(axis=1, dtype=np.int32)
            candidates = np.flatnonzero(n_equal >= min_equal)
            left = left[candidates]
            right = right[candidates]
            n_equal = n_equal[candidates]
        return left, right


def exact_jaccard(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute Jaccard similarity for pairs among a few hundred sets, using an incidence matrix."""
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    doc_freqs = np.diff(run_offsets(shingles[order]))
    # A shingle in only one set, or in all of them, affects every pair equally and needs no column.
    needs_column = (doc_freqs > 1) & (doc_freqs < len(sets))
    intersection_sizes = np.full(len(left), np.count_nonzero(doc_freqs == len(sets)))
    rows = parent_indices(sizes)[order[np.repeat(needs_column, doc_freqs)]]
    columns = parent_indices(doc_freqs[needs_column])
    offsets = sizes_to_offsets(doc_freqs[needs_column])
    for start in range(0, len(offsets) - 1, _SHINGLE_BATCH_SIZE):
        stop = min(start + _SHINGLE_BATCH_SIZE, len(offsets) - 1)
        cells = slice(offsets[start], offsets[stop])
        incidence = np.zeros((len(sets), stop - start), np.float32)
        incidence[rows[cells], columns[cells] - start] = 1
        intersection_sizes += (incidence @ incidence.T)[left, right].astype(np.int64)
    return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)
