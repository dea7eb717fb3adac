"""Longest common subsequence (LCS) of two lists of lines, computed in linear space."""

from collections.abc import Hashable, Iterator, Sequence

import numpy as np


def longest_common_subsequence(
    lines: Sequence[Hashable], other_lines: Sequence[Hashable]
) -> list[int]:
    """Return the ascending indices in ``lines`` of one LCS with ``other_lines``."""
    line_ids = {
        line: line_id
        for line_id, line in enumerate(set(lines).intersection(other_lines))
    }
    indices = [index for index, line in enumerate(lines) if line in line_ids]
    left = [line_ids[lines[index]] for index in indices]
    right = [line_ids[line] for line in other_lines if line in line_ids]
    if left == right:
        return indices
    return [
        indices[match]
        for match in _hirschberg_matches(np.array(left), np.array(right), 0)
    ]


def _hirschberg_matches(
    left: np.ndarray, right: np.ndarray, offset: int
) -> Iterator[int]:
    """Match the common prefix and suffix, then recursively bisect the rest (Hirschberg, 1975)."""
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    left = left[prefix_len : len(left) - suffix_len]
    right = right[prefix_len : len(right) - suffix_len]
    yield from range(offset, offset + prefix_len)
    offset += prefix_len
    if len(left) == 1 and left[0] in right:
        yield offset
    elif len(left) > 1 and len(right):
        mid = len(left) // 2
        lengths = (
            _lcs_lengths(left[:mid], right)
            + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        )
        split = int(lengths.argmax())
        yield from _hirschberg_matches(left[:mid], right[:split], offset)
        yield from _hirschberg_matches(left[mid:], right[split:], offset + mid)
    yield from range(offset + len(left), offset + len(left) + suffix_len)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_len = min(len(left), len(right))
    return int(np.append(left[:min_len] != right[:min_len], True).argmax())


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``."""
    dp_row = np.zeros(len(right) + 1, np.int32)
    for line_id in left:
        np.maximum.accumulate(
            np.maximum(dp_row[1:], dp_row[:-1] + (right == line_id)), out=dp_row[1:]
        )
    return dp_row
