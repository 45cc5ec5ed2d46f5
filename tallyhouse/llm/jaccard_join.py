"""Exact Jaccard self-join on word shingles using R-trees of count vectors, with connected-component clustering.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. Shingles are hashed into buckets. Similar sets differ in so few shingles that some of their largest buckets
   must be identical, so documents are blocked into *cells* by those buckets, with no false negatives.
3. Cells are split into *tiles* of bounded size. Within a tile, an R-tree of count vectors prunes most pairs.
   The remaining candidates are verified on their shingles, unless they are already known to be connected.
4. A cell too large for one tile is first linked through overlapping tiles, which connects a large cluster of
   near duplicates in linear time. Documents still outside the cell's main component are then compared with
   the others, skipping pairs that have too many unique shingles to reach the threshold.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import named_columns
from tallyhouse.llm.batches import (
    Columns,
    TokenizedTexts,
    map_groups,
    map_slices,
    mix64,
    shingles,
    is_run_start,
)
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.corpus import deduplicate_by_id, texts_by_id, exclude_ids
from tallyhouse.llm.count_tree import CountTree, count_vectors
from tallyhouse.llm.postings import find_shared_keys
from tallyhouse.llm.tiles import (
    GRADES,
    assign_all_pairs_tiles,
    assign_overlapping_tiles,
    remaining_tiles,
)
from tallyhouse.operators.skew import (
    salted_join,
    split_by_bloom_filter,
    with_group_totals,
)
from tallyhouse.sources.storage import materialize_with_cleanup, materialize

TILE_WEIGHT = 60_000

# Fixed weight added to each document's shingle count, to cap the documents per tile even when they are tiny.
_DOCUMENT_WEIGHT = 1000
_MAX_COORDINATES = 1024
# The low bits of a bucket's signature hold its size class.
_CLASS_MASK = 63


@dataclass(frozen=True)
class _SimilarityRule:
    """The shingle width and Jaccard threshold that define a match, with the batch operations that use them."""

    width: int
    threshold: Fraction

    @classmethod
    def of(cls, width: int, threshold: float) -> _SimilarityRule:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        return cls(width, Fraction(threshold).limit_denominator(1_000_000))

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = TokenizedTexts.of(texts)
        hashes = words.hashes()
        all_shingles = shingles(hashes, self.width)
        shingle_sets = []
        for start, end in pairwise(words.offsets.tolist()):
            if end - start >= self.width:
                doc_shingles = np.sort(all_shingles[start : end - self.width + 1])
                shingle_sets.append(doc_shingles[is_run_start(doc_shingles)])
            else:
                shingle_sets.append(shingles(hashes[start:end], max(end - start, 1)))
        return shingle_sets

    def slack(self, size: int) -> int:
        """Return the maximum number of shingles by which a set of this size can differ from a matching set."""
        return (
            size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )

    def describe(self, batch: pa.RecordBatch) -> Columns:
        """Compute the size and a 128-bit digest of each shingle set."""
        shingle_sets = self.sets(batch["text"])
        digests = [
            np.add.reduce(hashes).tobytes() + np.bitwise_xor.reduce(hashes).tobytes()
            for hashes in shingle_sets
        ]
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": [len(hashes) for hashes in shingle_sets],
            "digest": digests,
        }

    def signatures(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Compute each set's prefix signatures for its own size class and those of larger sets it could match."""
        keys, counts = [np.empty(0, np.uint64)], []
        for shingle_set in self.sets(batch["text"]):
            slack = self.slack(len(shingle_set))
            size_classes = (
                range(
                    slack.bit_length(),
                    self.slack(len(shingle_set) + slack).bit_length() + 1,
                )
                if slack
                else ()
            )
            doc_signatures = [
                _prefix_signatures(shingle_set, slack, size_class)
                for size_class in size_classes
            ]
            keys += doc_signatures
            counts.append(sum(map(len, doc_signatures)))
        return np.concatenate(keys), np.repeat(batch["doc_id"].to_numpy(), counts)

    def holdings(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Emit two postings per shingle: an even key for its `doc_id` and an odd key for its component `label`."""
        shingle_sets = self.sets(batch["text"])
        even_keys = np.concatenate(shingle_sets) << np.uint64(1)
        sizes = list(map(len, shingle_sets))
        posting_ids = [
            np.repeat(batch[name].to_numpy(), sizes) for name in ("doc_id", "label")
        ]
        return np.concatenate([even_keys, even_keys + np.uint64(1)]), np.concatenate(
            posting_ids
        )

    def link(self, tile: pa.RecordBatch) -> Columns:
        """Merge a tile's matching components and map each changed `label` to its root. Connected pairs are skipped."""
        shingle_sets = self.sets(tile["text"])
        initial_labels = tile["label"].to_numpy()
        labels = initial_labels.copy()
        for left, right in self._candidates(tile, shingle_sets):
            unconnected = labels[left] != labels[right]
            for a, b in zip(
                left[unconnected].tolist(), right[unconnected].tolist(), strict=True
            ):
                if (
                    labels[a] != labels[b]
                    and _jaccard(shingle_sets[a], shingle_sets[b]) >= self.threshold
                ):
                    labels[labels == max(labels[a], labels[b])] = min(
                        labels[a], labels[b]
                    )
        return {
            "doc_id": initial_labels[labels != initial_labels],
            "root": labels[labels != initial_labels],
        }

    def pair(self, tile: pa.RecordBatch) -> Columns:
        """Return all pairs within a tile that meet the similarity threshold."""
        shingle_sets = self.sets(tile["text"])
        ids = tile["doc_id"].to_pylist()
        matches = [
            (*sorted((ids[a], ids[b])), float(similarity))
            for left, right in self._candidates(tile, shingle_sets)
            for a, b in zip(left.tolist(), right.tolist(), strict=True)
            if (similarity := _jaccard(shingle_sets[a], shingle_sets[b]))
            >= self.threshold
        ]
        return {
            name: [row[i] for row in matches]
            for i, name in enumerate(("left_id", "right_id", "jaccard"))
        }

    def _candidates(
        self, tile: pa.RecordBatch, shingle_sets: list[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield distinct candidate pairs by querying an R-tree of the tile's `indexed` rows with its `probes` rows."""
        vectors = count_vectors(
            shingle_sets,
            min(2 * self.slack(max(map(len, shingle_sets))) + 16, _MAX_COORDINATES),
        )
        is_probe, is_indexed = (
            tile[side].to_numpy(zero_copy_only=False) for side in ("probes", "indexed")
        )
        tree = CountTree(vectors, np.flatnonzero(is_indexed))
        for left, right in tree.candidates(np.flatnonzero(is_probe), self.threshold):
            dedup_mask = (left < right) | ~is_indexed[left]
            yield left[dedup_mask], right[dedup_mask]


def _jaccard(left: np.ndarray, right: np.ndarray) -> Fraction:
    overlap = int(
        np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
    )
    return Fraction(overlap, len(left) + len(right) - overlap)


def _prefix_signatures(tokens: np.ndarray, slack: int, size_class: int) -> np.ndarray:
    """Return enough bucket signatures that sets differing in up to `slack` tokens share at least `num_extra + 1`.

    All sets order their buckets the same way, by count and then by index, so the prefix filter guarantee holds.
    """
    capacity = 1 << size_class
    num_buckets = 3 * capacity // 2 + 8
    num_extra = capacity // 8
    bucket_ids = (tokens % np.uint64(num_buckets)).astype(np.intp)
    bucket_sums = np.arange(num_buckets, dtype=np.uint64)
    np.add.at(bucket_sums, bucket_ids, tokens)
    largest_buckets = np.argsort(
        -np.bincount(bucket_ids, minlength=num_buckets), kind="stable"
    )[: slack + num_extra + 1]
    return mix64(bucket_sums[largest_buckets]) & ~np.uint64(_CLASS_MASK) | np.uint64(
        size_class
    )


def similarity_classes(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    A shingle set holds a document's distinct runs of `width` words, with ASCII letters lowercased; a shorter text
    yields one shingle. Two documents match if their Jaccard similarity is at least `threshold`, compared exactly.
    `tile_weight` is about half the number of shingles a task holds at once and does not affect the result.

    Null or blank text has an empty set and matches nothing. Ids are handled as in `deduplicate_by_id`, other
    columns are ignored, and empty input returns no rows.
    """
    rule = _SimilarityRule.of(width, threshold)
    return materialize_with_cleanup(
        documents.sparkSession,
        lambda: _SimilarityJoin(documents, rule, tile_weight).classes(),
    )


def find_similar_pairs(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Return the matching pairs behind `similarity_classes`: `left_id` < `right_id` and their `jaccard` similarity.

    Among documents with identical sets, the smallest id is canonical and the others are paired only with it.
    Every match between distinct sets is listed, so the output is quadratic in the size of a near-duplicate
    cluster. Prefer `similarity_classes` when cluster membership is enough.
    """
    rule = _SimilarityRule.of(width, threshold)
    return materialize_with_cleanup(
        documents.sparkSession,
        lambda: _SimilarityJoin(documents, rule, tile_weight).pairs(),
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each `similarity_classes` component, preserving all columns."""
    documents = deduplicate_by_id(documents)
    return exclude_ids(
        documents,
        similarity_classes(documents, width, threshold).where("doc_id <> component_id"),
    )


class _SimilarityJoin:
    """Materialized state of one join: each document's set size and canonical id (`twin`), cell members and texts."""

    def __init__(
        self, documents: DataFrame, rule: _SimilarityRule, tile_weight: int
    ) -> None:
        texts = texts_by_id(documents)
        self._similarity = rule
        self._tile_weight = tile_weight
        digests = materialize(
            map_slices(
                texts, rule.describe, "doc_id long, n_shingles long, digest binary"
            )
        )
        with_canonical_id = with_group_totals(
            digests, ["digest"], ["doc_id"], twin=("min", "doc_id")
        )
        self._sets = materialize(
            with_canonical_id.selectExpr(
                "doc_id", "n_shingles", "if(n_shingles = 0, doc_id, twin) AS twin"
            )
        )
        self._members = materialize(_assign_cells(texts, self._sets, rule, tile_weight))
        cells_per_document = self._members.groupBy("doc_id").agg(
            *named_columns(cells="collect_list(struct(cell, tiles))")
        )
        self._texts = materialize(
            split_by_bloom_filter(texts, self._members, ["doc_id"])[0].join(
                cells_per_document, "doc_id"
            )
        )
        self._member_texts = self._texts.selectExpr("doc_id", "text", "inline(cells)")

    def classes(self) -> DataFrame:
        def find_edges(tiled_texts: DataFrame) -> DataFrame:
            return map_groups(
                tiled_texts.groupBy("cell", "tile"),
                self._similarity.link,
                "doc_id long, root long",
            )

        components = connected_components(
            find_edges(
                assign_overlapping_tiles(self._member_texts, "text", "doc_id AS label")
            )
        )
        unresolved = materialize(self._unsettled_members(components))
        if not unresolved.isEmpty():
            texts, _ = split_by_bloom_filter(
                self._texts.drop("cells"), unresolved, ["doc_id"]
            )
            graded_members = materialize(self._with_grades(unresolved, texts))
            tile_assignments = materialize(
                remaining_tiles(graded_members, self._tile_weight, "doc_id", "label")
            )
            components = connected_components(
                components.unionByName(
                    find_edges(tile_assignments.join(texts, "doc_id"))
                )
            )
        labelled = salted_join(
            self._sets,
            components.withColumnRenamed("doc_id", "twin"),
            ["twin"],
            ["doc_id"],
            "left",
        )
        return labelled.selectExpr(
            "doc_id", "n_shingles", "coalesce(root, twin) AS component_id"
        )

    def pairs(self) -> DataFrame:
        tiled_texts = assign_all_pairs_tiles(self._member_texts, "doc_id", "text")
        schema = "left_id long, right_id long, jaccard double"
        matches = map_groups(
            tiled_texts.groupBy("cell", "tile"), self._similarity.pair, schema
        )
        return matches.distinct().union(
            self._sets.where("doc_id <> twin").selectExpr("twin", "doc_id", "1D")
        )

    def _unsettled_members(self, components: DataFrame) -> DataFrame:
        """Return the members of cells that span multiple tiles and components, with their current component `label`."""
        labelled = self._members.where("tiles > 1").join(components, "doc_id", "left")
        labelled = labelled.selectExpr(
            "cell", "doc_id", "weight", "coalesce(root, doc_id) AS label"
        )
        with_label_range = with_group_totals(
            labelled,
            ["cell"],
            ["doc_id"],
            lowest=("min", "label"),
            highest=("max", "label"),
        )
        return with_label_range.where("lowest < highest").drop("lowest", "highest")

    def _with_grades(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Keep members that could still match another component, adding their unique-to-shared shingle ratio as `grade`.

        A shingle unique to a document or component cannot be part of the overlap in such a match. The threshold
        therefore bounds the sum of two matching documents' ratios. Grades are scaled so that this bound is `GRADES`.
        """
        documents = members.selectExpr(
            "doc_id", "label", f"weight - {_DOCUMENT_WEIGHT} AS size"
        ).distinct()
        (total_shingles,) = documents.agg(F.expr("sum(size)")).first()
        shared_keys = find_shared_keys(
            texts.join(documents, "doc_id"),
            self._similarity.holdings,
            expected=2 * total_shingles,
        )
        counts = materialize(
            shared_keys.groupBy("doc_id").agg(
                *named_columns(alone="sum(~key & 1)", as_class="sum(key & 1)")
            )
        )
        with_component_counts = salted_join(
            documents,
            counts.selectExpr("doc_id AS label", "as_class"),
            ["label"],
            ["doc_id"],
        )
        shared_expr, (numerator, denominator) = (
            "least(alone, as_class)",
            self._similarity.threshold.as_integer_ratio(),
        )
        grade_expr = f"{GRADES * numerator} * (size - {shared_expr}) div greatest({denominator - numerator} * {shared_expr}, 1)"
        grades = with_component_counts.join(
            counts.drop("as_class"), "doc_id"
        ).selectExpr("doc_id", f"{grade_expr} AS grade")
        return members.join(grades.where(f"grade <= {GRADES}"), "doc_id")


def _assign_cells(
    texts: DataFrame, set_summaries: DataFrame, rule: _SimilarityRule, tile_weight: int
) -> DataFrame:
    """Assign documents to cells so that matching sets share at least one.

    Returns `cell`, `doc_id`, the document's `weight` and the cell's number of `tiles`. A cell is keyed by the first
    document id with a given signature, so a cluster's many signatures map to few cells. Each document uses its
    extra signatures to skip those with the lowest first ids, which tend to be boilerplate shared by unrelated documents.
    """
    (total_shingles,) = set_summaries.agg(
        F.expr("coalesce(sum(n_shingles), 0)")
    ).first()
    shared_signatures = find_shared_keys(
        texts, rule.signatures, expected=2 * rule.slack(total_shingles)
    )
    num_extra_expr = "shiftleft(1, int(size_class)) div 8"
    cells = (
        shared_signatures.groupBy(
            "doc_id", *named_columns(size_class=f"key & {_CLASS_MASK}")
        )
        .agg(*named_columns(firsts="sort_array(collect_list(first_id))"))
        .selectExpr(
            "doc_id",
            f"explode(array_distinct(slice(firsts, int({num_extra_expr}) + 1, size(firsts)))) AS cell",
        )
    )
    canonical_documents = set_summaries.where("doc_id = twin").selectExpr(
        "doc_id", f"n_shingles + {_DOCUMENT_WEIGHT} AS weight"
    )
    members = materialize(cells.join(canonical_documents, "doc_id").distinct())
    with_cell_weight = with_group_totals(
        members, ["cell"], ["doc_id"], cell_weight=("sum", "weight")
    )
    return with_cell_weight.where("cell_weight > weight").selectExpr(
        "cell", "doc_id", "weight", f"ceil(cell_weight / {tile_weight}) AS tiles"
    )
