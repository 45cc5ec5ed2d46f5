"""An R-tree over count vectors that gives an upper bound on set overlap without comparing set elements.

Tokens are hashed into buckets, and each set is represented as a point whose coordinates are its bucket counts.
Within a bucket, the overlap of two sets is at most the smaller count. Summing these minima against the upper
corner of a bounding box gives an upper bound on the overlap with every set in that box.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

_FANOUT = 16


def count_vectors(token_sets: Sequence[np.ndarray], num_buckets: int) -> np.ndarray:
    """Return one row per set of token hashes, with its token count in each of `num_buckets` buckets."""
    counts = [
        np.bincount(
            (tokens % np.uint64(num_buckets)).astype(np.intp), minlength=num_buckets
        )
        for tokens in token_sets
    ]
    return np.array(counts, np.int32)


@dataclass(frozen=True)
class _Node:
    """R-tree node storing each child's upper corner and minimum set size. A leaf's children are point indices."""

    corners: np.ndarray
    smallest: np.ndarray
    children: list[_Node] | np.ndarray


class CountTree:
    """An R-tree over selected rows of `points`, bulk-loaded by splitting on the dimension with the widest range."""

    def __init__(self, points: np.ndarray, indices: np.ndarray) -> None:
        self._points = points
        self._sizes = points.sum(axis=1)
        self._root = self._load(indices)

    def _load(self, indices: np.ndarray) -> _Node:
        points = self._points[indices]
        if len(indices) <= _FANOUT:
            return _Node(points, self._sizes[indices], indices)
        sorted_indices = indices[np.argsort(points[:, np.ptp(points, axis=0).argmax()])]
        splits = np.array_split(
            sorted_indices, min(_FANOUT, -(-len(indices) // _FANOUT))
        )
        children = [self._load(split) for split in splits]
        corners = np.array([child.corners.max(axis=0) for child in children])
        return _Node(
            corners, np.array([child.smallest.min() for child in children]), children
        )

    def candidates(
        self, probes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per leaf, the (probe, indexed point) pairs whose Jaccard upper bound is at least `threshold`."""
        stack = [(self._root, probes)]
        while stack:
            node, probes = stack.pop()
            max_overlap = np.minimum(self._points[probes, None], node.corners).sum(
                axis=2
            )
            min_union = self._sizes[probes, None] + np.maximum(
                node.smallest - max_overlap, 0
            )
            is_candidate = (
                max_overlap * threshold.denominator >= min_union * threshold.numerator
            )
            if isinstance(node.children, list):
                stack += [
                    (node.children[i], probes[is_candidate[:, i]])
                    for i in np.flatnonzero(is_candidate.any(axis=0))
                ]
            else:
                probe_idx, child_idx = np.nonzero(is_candidate)
                yield probes[probe_idx], node.children[child_idx]
