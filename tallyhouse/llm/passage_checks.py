"""Verify candidate passages. Each match is a half-open range [`start`, `end`) of a document's windows."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import named_columns
from tallyhouse.llm.batches import (
    Columns,
    flatten_binary,
    map_groups,
    map_slices,
    expand_intervals,
    shingles,
    is_run_start,
)
from tallyhouse.llm.passage_candidates import (
    WORD_HASH_DTYPE,
    PassageRule,
    lookup_first_doc_ids,
    group_shared_keys_by_document,
)
from tallyhouse.llm.postings import find_shared_keys
from tallyhouse.operators.skew import salted_join, with_group_totals
from tallyhouse.sources.storage import materialize

WORD_HASH_BYTES = WORD_HASH_DTYPE.itemsize
MATCHES_SCHEMA = "doc_id long, start long, end long, source_id long"
_WORDS_PER_TASK = 1 << 14
WINDOW_BATCH_SIZE = 1 << 13


def verify_candidates(candidates: DataFrame, rule: PassageRule) -> DataFrame:
    """Return the runs of claimed windows that match their source. Sources with many claims are salted across tasks."""
    substring_args = f"int({WORD_HASH_BYTES} * (start - offset) + 1), int({WORD_HASH_BYTES} * (`end` - start + {rule.min_words - 1}))"
    claims = candidates.selectExpr(
        "doc_id", "offset", "words", "inline(claims)"
    ).selectExpr(
        "source_id",
        "doc_id",
        "start AS offset",
        f"substring(words, {substring_args}) AS words",
    )
    claims_with_load = with_group_totals(
        claims, ["source_id"], ["doc_id"], load=("sum", "length(words)")
    )
    salt = f"pmod(xxhash64(doc_id), ceil(load / {WORD_HASH_BYTES * _WORDS_PER_TASK}))"
    salted_claims = claims_with_load.selectExpr(
        "source_id", f"{salt} AS task", "doc_id", "offset", "words"
    )
    source_passages = candidates.selectExpr(
        "doc_id AS source_id", "doc_id", "offset", "words"
    )
    sources = salted_join(
        materialize(salted_claims.select("source_id", "task").distinct()),
        source_passages,
        ["source_id"],
        ["task"],
    )
    groups = salted_claims.unionByName(sources).groupBy("source_id", "task")
    return map_groups(groups, lambda batch: _verify_batch(batch, rule), MATCHES_SCHEMA)


class PassageBatch:
    """Rows of `doc_id`, `offset` and `words`, flattened into one word array with the start position of each window."""

    def __init__(self, rows: pa.RecordBatch, rule: PassageRule) -> None:
        data, offsets = flatten_binary(rows["words"])
        self._rows = rows
        self._rule = rule
        self.offsets = offsets // WORD_HASH_BYTES
        self.words = data.view(WORD_HASH_DTYPE)
        window_counts = np.diff(self.offsets) - rule.min_words + 1
        self.starts = expand_intervals(self.offsets[:-1], window_counts)
        self.row_of = np.repeat(np.arange(len(rows)), window_counts)

    @cached_property
    def exact(self) -> np.ndarray:
        """A hash of each window's words, used for exact matching."""
        return shingles(self.words, self._rule.min_words)[self.starts]

    def numbers(self) -> np.ndarray:
        """Return each window's index within its document."""
        return (
            self.starts
            + (self._rows["offset"].to_numpy() - self.offsets[:-1])[self.row_of]
        )

    def settled(self) -> np.ndarray:
        """Return a mask of already matched windows: those inside the `spans` that `with_spans` added to their row."""
        spans = self._rows["spans"].flatten()
        rows = pc.list_parent_indices(self._rows["spans"]).to_numpy()
        window_keys = self.row_of << 32 | self.numbers()
        num_started, num_ended = (
            np.searchsorted(
                np.sort(rows << 32 | spans.field(bound).to_numpy()),
                window_keys,
                side="right",
            )
            for bound in ("start", "end")
        )
        return num_started > num_ended

    def matches(self, window_indices: np.ndarray, sources: np.ndarray) -> Columns:
        """Group consecutive windows with the same source into matches. `window_indices` must be sorted."""
        run_starts = np.flatnonzero(
            is_run_start(self.starts[window_indices] - np.arange(len(window_indices)))
            | is_run_start(sources)
        )
        start = self.numbers()[window_indices[run_starts]]
        return {
            "doc_id": self._rows["doc_id"].take(
                self.row_of[window_indices[run_starts]]
            ),
            "start": start,
            "end": start + np.diff(run_starts, append=len(window_indices)),
            "source_id": sources[run_starts],
        }


def _verify_batch(batch: pa.RecordBatch, rule: PassageRule) -> Columns:
    is_source = pc.equal(batch["doc_id"], batch["source_id"])
    source = PassageBatch(batch.filter(is_source), rule)
    claims = PassageBatch(batch.filter(pc.invert(is_source)), rule)
    is_duplicate = find_first_indices(claims.exact, source.exact) >= 0
    if not is_duplicate.all():
        is_duplicate[~is_duplicate] = _is_near_duplicate(
            claims, claims.starts[~is_duplicate], source, rule
        )
    duplicate_indices = np.flatnonzero(is_duplicate)
    return claims.matches(
        duplicate_indices,
        np.full(len(duplicate_indices), batch["source_id"][0].as_py()),
    )


def find_first_indices(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence in `among`, or -1 if it is absent."""
    if not len(among):
        return np.full(len(values), -1)
    unique_values, first_indices = np.unique(among, return_index=True)
    positions = np.searchsorted(unique_values, values).clip(max=len(unique_values) - 1)
    return np.where(unique_values[positions] == values, first_indices[positions], -1)


def _is_near_duplicate(
    claims: PassageBatch, starts: np.ndarray, source: PassageBatch, rule: PassageRule
) -> np.ndarray:
    """Return whether each window is similar to the last source window that contains its first shingle."""
    claim_shingles = shingles(claims.words, rule.width)
    source_shingles = shingles(source.words, rule.width)
    source_positions = find_first_indices(claim_shingles, source_shingles)
    is_similar = np.zeros(len(starts), bool)
    eligible = np.flatnonzero(
        (source_positions[starts] >= 0)
        & (source_positions[starts + rule.length - 1] >= 0)
    )
    for batch_start in range(0, len(eligible), WINDOW_BATCH_SIZE):
        batch_indices = eligible[batch_start : batch_start + WINDOW_BATCH_SIZE]
        aligned_starts = source.starts[
            np.searchsorted(
                source.starts, source_positions[starts[batch_indices]], side="right"
            )
            - 1
        ]
        claim_windows = sliding_window_view(claim_shingles, rule.length)[
            starts[batch_indices]
        ]
        source_windows = sliding_window_view(source_shingles, rule.length)[
            aligned_starts
        ]
        is_similar[batch_indices] = (
            jaccard(claim_windows, source_windows) >= rule.threshold
        )
    return is_similar


def jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise Jaccard similarity of two matrices, treating each row as a set."""
    union_size = _count_distinct_per_row(np.hstack([left, right]))
    return (
        _count_distinct_per_row(left) + _count_distinct_per_row(right) - union_size
    ) / union_size


def _count_distinct_per_row(matrix: np.ndarray) -> np.ndarray:
    return np.count_nonzero(np.diff(np.sort(matrix, axis=1), axis=1), axis=1) + 1


def with_spans(passages: DataFrame, matches: DataFrame, rule: PassageRule) -> DataFrame:
    """Add a `spans` column with the match ranges that overlap each passage's windows."""
    end = f"offset + length(words) div {WORD_HASH_BYTES} - {rule.min_words - 1}"
    overlapping_spans = (
        f"filter(spans, span -> span.`end` > offset AND span.start < {end})"
    )
    spans_by_doc = matches.groupBy("doc_id").agg(
        *named_columns(spans="collect_list(struct(start, `end`))")
    )
    return passages.join(spans_by_doc, "doc_id", "left").withColumn(
        "spans", F.expr(overlapping_spans)
    )


def find_exact_matches(
    candidates: DataFrame, verified: DataFrame, rule: PassageRule
) -> DataFrame:
    """Find exact duplicates among the windows that share all bands but have no verified source."""

    def find_unmatched_windows(
        batch: pa.RecordBatch,
    ) -> tuple[PassageBatch, np.ndarray]:
        passages = PassageBatch(batch, rule)
        return passages, np.flatnonzero(
            flatten_binary(batch["unanimous"])[0].view(bool) & ~passages.settled()
        )

    def extract_postings(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        passages, unmatched = find_unmatched_windows(batch)
        return (
            passages.exact[unmatched],
            batch["doc_id"].to_numpy()[passages.row_of[unmatched]],
        )

    def find_duplicates(batch: pa.RecordBatch) -> Columns:
        passages, unmatched = find_unmatched_windows(batch)
        indices, source_ids = lookup_first_doc_ids(
            batch["shared"], passages.exact[unmatched]
        )
        has_earlier_source = (
            source_ids < batch["doc_id"].to_numpy()[passages.row_of[unmatched[indices]]]
        )
        return passages.matches(
            unmatched[indices[has_earlier_source]], source_ids[has_earlier_source]
        )

    passages = candidates.where("contains(unanimous, X'01')").drop("claims")
    (num_windows,) = passages.agg(F.expr("coalesce(sum(length(unanimous)), 0)")).first()
    passages = with_spans(passages, verified, rule)
    duplicate_keys = find_shared_keys(
        passages, extract_postings, num_windows, sized_by="words"
    ).where("first_id < doc_id")
    return map_slices(
        passages.join(group_shared_keys_by_document(duplicate_keys), "doc_id"),
        find_duplicates,
        MATCHES_SCHEMA,
        sized_by="words",
    )
