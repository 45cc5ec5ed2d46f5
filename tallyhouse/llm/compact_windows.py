"""Compact windows: the subsequences of a text, grouped by their min-hash (Peng, Wang and Deng, 2023).

In the Cartesian tree of a hash sequence, each node is the minimum of an interval, and its children cover the
subintervals on either side. Every subsequence of the interval that contains the node has that min-hash. One node
therefore represents many subsequences, and about 2n / (length + 1) nodes cover all subsequences of a given length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.batches import (
    lengths_to_offsets,
    expand_intervals,
    mix64,
    is_run_start,
)


class CompactWindows(NamedTuple):
    """Windows in text order. All subsequences starting between `first` and `last`, inclusive, share a `signature`."""

    signature: np.ndarray
    first: np.ndarray
    last: np.ndarray


def build_compact_windows(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> CompactWindows:
    """Build windows that cover each subsequence of `length` hashes in the given sequences exactly once.

    All trees are built together, level by level, stopping at intervals shorter than `length`. An interval is split
    at all tied minima at once, with the leftmost taking precedence, so repetitive text does not increase tree depth.
    """
    level_windows = [(hashes[:0], starts[:0], starts[:0])]
    while (long_enough := ends - starts >= length).any():
        starts = starts[long_enough]
        ends = ends[long_enough]
        sizes = ends - starts
        positions = expand_intervals(starts, sizes)
        offsets = lengths_to_offsets(sizes)
        values = hashes[positions]
        min_idx = np.flatnonzero(
            values == np.repeat(np.minimum.reduceat(values, offsets[:-1]), sizes)
        )
        pivots = positions[min_idx]
        interval_idx = np.searchsorted(offsets, min_idx, side="right") - 1
        is_leftmost = is_run_start(interval_idx)
        left_bounds = np.where(
            is_leftmost, starts[interval_idx], np.roll(pivots, 1) + 1
        )
        first = np.maximum(left_bounds, pivots - length + 1)
        last = np.minimum(pivots, ends[interval_idx] - length)
        level_windows.append(
            (values[min_idx][first <= last], first[first <= last], last[first <= last])
        )
        starts = np.concatenate([left_bounds, pivots[np.roll(is_leftmost, -1)] + 1])
        ends = np.concatenate([pivots, ends])
    min_hashes, first, last = map(np.concatenate, zip(*level_windows, strict=True))
    order = np.argsort(first)
    return CompactWindows(min_hashes[order], first[order], last[order])


def join_windows(one: CompactWindows, other: CompactWindows) -> CompactWindows:
    """Interval-join the windows of two hash functions, grouping subsequences that share both signatures."""
    first = np.sort(np.concatenate([one.first, other.first]), kind="stable")
    first = first[is_run_start(first)]
    one_idx, other_idx = (
        np.searchsorted(windows.first, first, side="right") - 1
        for windows in (one, other)
    )
    signature = mix64(one.signature[one_idx]) + other.signature[other_idx]
    return CompactWindows(
        signature, first, np.minimum(one.last[one_idx], other.last[other_idx])
    )


def interval_coverage(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Count the half-open intervals covering each position below `size`."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values in `mask`."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
