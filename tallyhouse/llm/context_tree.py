"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) over bytes, as a distributed table of code lengths.

Each byte is decomposed into eight binary decisions. Each decision, identified by the preceding bits, has a context
tree over the last byte, the last two bytes, and so on. Every node averages its Krichevsky-Trofimov (KT) estimate
with the product of its children's probabilities, which mixes all prunings of the tree at once. These block
probabilities depend only on counts, so the corpus can be counted in any order, after which the counts are fixed.

An *n-gram* key packs a byte above its context, with the most recent context byte most significant. A *node* key packs
the decision above its context in the same way, so dropping the lowest byte gives the parent. Subtrees rooted at two
bytes of context are weighted in parallel. Only the levels above them, at most 255 * 257 nodes, are collected to
the driver.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from tallyhouse.functions.expressions import array_literal, named_columns
from tallyhouse.llm.batches import Columns, flatten_binary, map_groups
from tallyhouse.session import get_shuffle_partitions

# This byte never occurs in UTF-8. It pads the context at the start of a text and marks the end of the text.
BOUNDARY = b"\xff"
DEPTHS = range(2, 7)

_SUBTREE_DEPTH = 2
_GRAMS_PER_GROUP = 200_000
_SUMMARY = ("nodes", "zeros", "ones", "log_weighted")


def extract_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array with the n-gram of every byte and end-of-text marker, and each text's offset into it."""
    data, offsets = flatten_binary(
        pc.binary_join_element_wise(
            BOUNDARY * depth, texts.cast(pa.binary()), BOUNDARY, b""
        )
    )
    byte_windows = np.ndarray(
        len(data), "<i8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    within_text = np.ones(len(data), bool)
    within_text[offsets[1:, None] - np.arange(1, depth + 1)] = False
    ngrams = byte_windows[within_text]
    ngrams &= (1 << 8 * (depth + 1)) - 1
    return ngrams, offsets - depth * np.arange(len(offsets))


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in unique_values.tolist()])[inverse]


@dataclass(frozen=True)
class _TreeLevel:
    """Nodes at one depth in ascending order, with bit counts, weighted log probabilities and KT estimate weights."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    own_weight: np.ndarray

    @classmethod
    def gather(
        cls,
        nodes: np.ndarray,
        zeros: np.ndarray,
        ones: np.ndarray,
        child_log_probs: np.ndarray | None,
    ) -> _TreeLevel:
        """Aggregate rows by node. `child_log_probs` is the children's weighted log probability, or None for leaves."""
        nodes, inverse = np.unique(nodes, return_inverse=True)
        zeros = np.bincount(inverse, zeros)
        ones = np.bincount(inverse, ones)
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if child_log_probs is None:
            return cls(nodes, zeros, ones, log_kt, np.ones(len(nodes)))
        log_gain = np.logaddexp(0, np.bincount(inverse, child_log_probs) - log_kt)
        return cls(
            nodes, zeros, ones, log_kt + log_gain - math.log(2), np.exp(-log_gain)
        )

    def parents(self) -> _TreeLevel:
        return _TreeLevel.gather(
            self.nodes >> 8, self.zeros, self.ones, self.log_weighted
        )

    def mix(
        self, nodes: np.ndarray, bits: np.ndarray, child_probs: np.ndarray
    ) -> np.ndarray:
        """Return the probability of `bits` at `nodes`, mixing KT estimates with `child_probs` from deeper contexts."""
        idx = np.searchsorted(self.nodes, nodes)
        zeros = self.zeros[idx]
        ones = self.ones[idx]
        weight = self.own_weight[idx]
        return (
            weight * (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
            + (1 - weight) * child_probs
        )


def _iter_bit_decisions(
    subtrees: pa.RecordBatch, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, list[_TreeLevel]]]:
    """For each bit position, yield every n-gram's leaf and bit, and the levels from leaves to subtree roots."""
    ngrams = subtrees["key"].to_numpy()
    counts = subtrees["learnt"].to_numpy()
    marked_bytes = ngrams >> 8 * depth | 256
    contexts = ngrams & (1 << 8 * depth) - 1
    for remaining_bits in range(8, 0, -1):
        leaves = marked_bytes >> remaining_bits << 8 * depth | contexts
        bits = marked_bytes >> remaining_bits - 1 & 1
        levels = [_TreeLevel.gather(leaves, counts * (1 - bits), counts * bits, None)]
        for _ in range(depth - _SUBTREE_DEPTH):
            levels.append(levels[-1].parents())
        yield leaves, bits, levels


def _group_subtrees(ngram_counts: DataFrame, depth: int) -> GroupedData:
    """Partition n-grams into one group per task, assigning whole subtrees, largest first, to the least-loaded group."""
    subtree_expr = f"int(shiftright(key, {8 * (depth - _SUBTREE_DEPTH)}) & {256**_SUBTREE_DEPTH - 1})"
    sizes = (
        ngram_counts.groupBy(*named_columns(subtree=subtree_expr))
        .count()
        .select("count", "subtree")
        .collect()
    )
    num_groups = max(
        get_shuffle_partitions(ngram_counts.sparkSession),
        sum(size for size, _ in sizes) // _GRAMS_PER_GROUP,
    )
    load_heap = [(0, group) for group in range(num_groups)]
    group_by_subtree = [0] * 256**_SUBTREE_DEPTH
    for size, subtree_id in sorted(sizes, reverse=True):
        load, group_by_subtree[subtree_id] = load_heap[0]
        heapq.heapreplace(load_heap, (load + size, group_by_subtree[subtree_id]))
    assigned_df = ngram_counts.selectExpr(
        "*", f"{array_literal(group_by_subtree, 'int')}[{subtree_expr}] AS forest"
    )
    return assigned_df.repartitionById(num_groups, "forest").groupBy("forest")


def with_code_lengths(ngram_counts: DataFrame, depth: int) -> DataFrame:
    """Add a `bits` column with the code length of each n-gram.

    `ngram_counts` must be materialized, with a unique n-gram `key`, its training count `learnt` (possibly 0),
    and its observed count `seen`.
    """
    subtrees = _group_subtrees(ngram_counts, depth)

    def summarize_subtrees(batch: pa.RecordBatch) -> Columns:
        root_levels = [levels[-1] for _, _, levels in _iter_bit_decisions(batch, depth)]
        return {
            name: np.concatenate([getattr(level, name) for level in root_levels])
            for name in _SUMMARY
        }

    roots_df = map_groups(
        subtrees,
        summarize_subtrees,
        "nodes long, zeros double, ones double, log_weighted double",
    )
    sum_columns = named_columns(**{name: f"sum({name})" for name in _SUMMARY[1:]})
    parent_stats = (
        roots_df.groupBy(*named_columns(nodes="shiftright(nodes, 8)"))
        .agg(*sum_columns)
        .toArrow()
    )
    last_byte_level = _TreeLevel.gather(
        *(parent_stats[name].to_numpy() for name in _SUMMARY)
    )
    top_levels = [last_byte_level, last_byte_level.parents()]

    def compute_code_lengths(batch: pa.RecordBatch) -> Columns:
        code_lengths = np.zeros(len(batch))
        for leaves, bits, levels in _iter_bit_decisions(batch, depth):
            probability = np.zeros(len(batch))
            for height, level in enumerate(levels + top_levels):
                probability = level.mix(leaves >> 8 * height, bits, probability)
            code_lengths -= np.log2(probability)
        return {
            "key": batch["key"],
            "learnt": batch["learnt"],
            "seen": batch["seen"],
            "bits": code_lengths,
        }

    return map_groups(
        subtrees, compute_code_lengths, "key long, learnt long, seen long, bits double"
    )
