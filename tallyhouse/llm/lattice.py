"""Subword segmentation lattices, using the forward-backward algorithm to sum over all segmentations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import flatten_binary, lengths_to_offsets, expand_intervals
from tallyhouse.llm.vocabulary import WORD_START, Vocabulary

# Longer words are split into segments of this many bytes. Pieces cannot cross a segment boundary.
MAX_SEGMENT_BYTES = 64
# Per-byte scaling that keeps a segment's sum within double range when piece probabilities are >= `MIN_PROBABILITY`.
_SCALE_FACTOR = 10_000.0
MIN_PROBABILITY = 1e-8
# Sentinel appended to each segment. It produces an edge key below all valid keys, which ends the trie traversal.
_STOP = -(1 << 40)


class Trie:
    """An array-backed vocabulary trie for vectorised traversal over many words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._edges = pd.Index(list(vocabulary.edges), dtype=np.int64)
        self._children = np.array(list(vocabulary.edges.values()))
        self._piece_at = np.array(vocabulary.piece_at, np.int32)

    def pieces_from(
        self, data: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield (start offsets, length, piece ids) for the pieces that match `data` at `starts`, shortest first."""
        nodes, length = np.zeros(len(starts), np.int64), 0
        while len(starts):
            edges = self._edges.get_indexer(256 * nodes + data[starts + length])
            starts = starts[edges >= 0]
            nodes = self._children[edges[edges >= 0]]
            length = length + 1
            pieces = self._piece_at[nodes]
            if (is_terminal := pieces >= 0).any():
                yield starts[is_terminal], length, pieces[is_terminal]


class Lattice:
    """A segmentation lattice for a batch of words, with each matching piece as an arc between byte positions.

    Piece probabilities are passed as a matrix with one row per piece and one column per model.
    """

    def __init__(self, trie: Trie, words: pa.Array) -> None:
        data, offsets = flatten_binary(
            pc.binary_join_element_wise(WORD_START, words, b"")
        )
        segment_counts = -(-np.diff(offsets) // MAX_SEGMENT_BYTES)
        segment_offsets = np.repeat(
            offsets[:-1], segment_counts
        ) + MAX_SEGMENT_BYTES * expand_intervals(
            np.zeros_like(segment_counts), segment_counts
        )
        self._first_stretch = lengths_to_offsets(segment_counts)
        self._lengths = np.diff(segment_offsets, append=len(data))
        self._starts = segment_offsets + np.arange(len(segment_offsets))
        self._ends = self._starts + self._lengths
        data = np.insert(data.astype(np.int64), segment_offsets + self._lengths, _STOP)
        self._positions = len(data)
        self._arcs = [
            arcs
            for depth in range(self._lengths.max(initial=0))
            for arcs in trie.pieces_from(
                data, self._starts[self._lengths > depth] + depth
            )
        ]

    def _forward(self, probabilities: np.ndarray) -> np.ndarray:
        forward = np.zeros((self._positions, *probabilities.shape[1:]))
        forward[self._starts] = 1
        for starts, length, pieces in self._arcs:
            incoming_mass = forward.take(starts, axis=0) * (
                probabilities.take(pieces, axis=0) * _SCALE_FACTOR**length
            )
            forward[starts + length] = incoming_mass + forward.take(
                starts + length, axis=0
            )
        return forward

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each word under each model, marginalised over all segmentations."""
        segment_log_probs = (
            np.log(self._forward(probabilities)[self._ends])
            - np.log(_SCALE_FACTOR) * self._lengths[:, None]
        )
        return np.add.reduceat(segment_log_probs, self._first_stretch[:-1])

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under one model's probability vector, weighted by `word_counts`."""
        forward = self._forward(probabilities)
        backward = np.zeros(self._positions)
        backward[self._ends] = (
            np.repeat(word_counts, np.diff(self._first_stretch)) / forward[self._ends]
        )
        counts = np.zeros(len(probabilities))
        for starts, length, pieces in reversed(self._arcs):
            outgoing_mass = (
                probabilities[pieces]
                * _SCALE_FACTOR**length
                * backward[starts + length]
            )
            backward[starts] += outgoing_mass
            np.add.at(counts, pieces, forward[starts] * outgoing_mass)
        return counts
