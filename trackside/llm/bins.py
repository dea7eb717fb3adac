"""Bin packing for one bounded group of items: best-fit decreasing, followed by local search."""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

import numpy as np

Bins = list[list[int]]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> Bins:
    """Pack items, largest first, into the tightest bin that fits. Return item indices per bin."""
    bins: Bins = []
    open_bins: list[tuple[int, int]] = []
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        pos = bisect_left(open_bins, (sizes[item], 0))
        if pos < len(open_bins):
            free_space, bin_id = open_bins.pop(pos)
        else:
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        bins[bin_id].append(item)
        if free_space > sizes[item]:
            insort(open_bins, (free_space - sizes[item], bin_id))
    return bins


def improve_by_exchanges(bins: Bins, sizes: Sequence[int], capacity: int) -> Bins:
    """Exchange items between underfull bins while the sum of squared bin loads increases.

    An exchange is a single-item move, a 1-for-1 swap, or a 2-for-1 swap in either direction. Each
    concentrates load in one bin at the expense of another, and empty bins are dropped.
    The objective is a bounded integer, so the search terminates at a local optimum.
    """
    search = _ExchangeSearch(bins, sizes, capacity)
    while search.sweep():
        pass
    return [items for items in search.bins if items]


class _ExchangeSearch:
    """Local search state: the bins and each underfull bin's movable subsets of up to two items."""

    def __init__(self, bins: Bins, sizes: Sequence[int], capacity: int):
        self.bins = [list(items) for items in bins]
        self._sizes = sizes
        self._capacity = capacity
        self._fills = np.array(
            [sum(sizes[item] for item in items) for items in bins], np.int64
        )
        self._bundles = [self._bundles_of(bin_id) for bin_id in range(len(bins))]
        self._offers = self._offers_of(range(len(bins)))

    def sweep(self) -> bool:
        """Apply each bin's improving exchanges, emptiest first. Return True if any item moved."""
        improved = False
        for source in np.argsort(self._fills, kind="stable").tolist():
            while self._bundles[source] and self._make_best_exchange(source):
                improved = True
        return improved

    def _make_best_exchange(self, source: int) -> bool:
        targets, incoming_counts, incoming_sizes, loads = self._offers
        outgoing = np.array(list(self._bundles[source]))
        deltas = outgoing[:, 1:] - incoming_sizes
        out_indices, in_indices = np.nonzero(
            (deltas > 0) & (deltas <= self._capacity - loads)
        )
        deltas = deltas[out_indices, in_indices]
        gains = deltas * (loads[in_indices] + deltas - self._fills[source])
        gains[
            (targets[in_indices] == source)
            | (outgoing[out_indices, 0] + incoming_counts[in_indices] > 3)
        ] = 0
        if not len(gains) or gains[best := gains.argmax()] <= 0:
            return False
        target, *incoming_key = self._offers[:3, in_indices[best]].tolist()
        self._move(
            self._bundles[source][tuple(outgoing[out_indices[best]].tolist())],
            source,
            target,
        )
        self._move(self._bundles[target][tuple(incoming_key)], target, source)
        for bin_id in (source, target):
            self._bundles[bin_id] = self._bundles_of(bin_id)
        unchanged_offers = self._offers.compress(
            (targets != source) & (targets != target), axis=1
        )
        self._offers = np.hstack([unchanged_offers, self._offers_of([source, target])])
        return True

    def _move(self, items: tuple[int, ...], source: int, target: int) -> None:
        for item in items:
            self.bins[source].remove(item)
            self.bins[target].append(item)
            self._fills[source] -= self._sizes[item]
            self._fills[target] += self._sizes[item]

    def _bundles_of(self, bin_id: int) -> dict[tuple[int, int], tuple[int, ...]]:
        """Return one item subset per (count, total size). Full and empty bins have none."""
        if not 0 < self._fills[bin_id] < self._capacity:
            return {}
        items_by_size = defaultdict(list)
        for item in self.bins[bin_id]:
            items_by_size[self._sizes[item]].append(item)
        items = [item for group in items_by_size.values() for item in group[:2]]
        subsets = (
            subset for count in range(3) for subset in combinations(items, count)
        )
        return {
            (len(subset), sum(self._sizes[item] for item in subset)): subset
            for subset in subsets
        }

    def _offers_of(self, bin_ids: Sequence[int]) -> np.ndarray:
        rows = [
            (i, *subset_key, self._fills[i])
            for i in bin_ids
            for subset_key in self._bundles[i]
        ]
        return np.array(rows, np.int64).reshape(-1, 4).T.copy()
